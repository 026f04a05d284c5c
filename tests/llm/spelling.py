"""Brute-force reference implementation of spelling variant grouping."""

import os
import re


def reference_letter_runs(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall("[a-zÀ-ÿ]+", lowercased)


def is_one_edit_apart(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def reference_variant_groups(counts, min_length=7):
    """Return the expected rows of ``group_variants``, sorted."""
    freq = {
        word: count
        for word, count in counts.items()
        if count >= 2 and len(word) >= min_length
    }
    neighbors = {
        word: [other for other in freq if is_one_edit_apart(word, other)]
        for word in freq
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-freq[w], w))
        for word in freq
        if neighbors[word]
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if freq[neighbor] >= 10 * freq[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    rows = [
        (
            w,
            parents.get(w),
            find_root(w),
            freq[w],
            len(neighbors[w]),
            freq.get(parents.get(w)),
        )
        for w in freq
    ]
    return sorted(rows, key=repr)
