"""Group rare spellings under much more frequent words at edit distance 1.

Words of each length are partitioned into cells by the top levels of a k-d tree over their letter
counts. Each word is indexed in one cell. It is also routed as a query to the cells, for its own
length and one shorter, whose bounding boxes are within one edit, where the search continues (see
``one_edit``). Each task pre-aggregates its pairs by word, so the pairs are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import literal
from ticketmill.llm.kd_tree import KdTree
from ticketmill.llm.one_edit import WordIndex, to_code_points, letter_counts
from ticketmill.llm.tasks import Columns, map_batches, map_groups, get_parallelism
from ticketmill.operators.graph import find_roots
from ticketmill.scratch import materialize, materialize_counting, coalesce_for_row_count

# Word characters, written as the body of a regex character class.
LETTERS = r"A-Za-z\xC0-\xFF"

# Approximate sample size and maximum word length for fitting the top tree levels.
_SAMPLE_WORDS, _SAMPLE_LENGTH = 200_000, 64
_MIN_SAMPLES_PER_CELL = 8
# Cells smaller than this are not worth the task overhead.
_SMALL_INPUT_LETTERS = 20_000
# A word's role in a cell: index entry, query indexed in this cell, or query from another cell.
_INDEXED, _RESIDENT, _VISITOR = range(3)
# Each join side's predicate and per-task size, as a multiple of ``cell_letters``.
_JOIN_SIDES = {
    "index_block": (f"role = {_INDEXED}", 2),
    "query_block": (f"role <> {_INDEXED}", 4),
}
_CELL_KEY = ["length", "cell"]
_ROUTED_SCHEMA = "length int, cell int, role byte, word string, n long"


def extract_letter_runs(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` letters.

    Texts are scanned in full, and only ASCII letters are lowercased. Null or empty texts yield no
    rows, duplicate rows yield duplicate runs, null ids pass through, and other columns are ignored.
    """
    runs_expr = (
        f"regexp_extract_all(text, {literal(f'[{letters}]{{{min_length},}}+')}, 0)"
    )
    # Spark's lower() is much faster, but it also lowercases non-ASCII letters.
    word_expr = f"""if(octet_length(run) = length(run), lower(run),
        translate(run, '{ascii_uppercase}', '{ascii_lowercase}'))"""
    exploded_df = documents.selectExpr("doc_id", f"explode({runs_expr}) AS run")
    return exploded_df.selectExpr("doc_id", f"{word_expr} AS word")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    cell_letters: int = 500_000,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` given one row per ``word`` occurrence.

    Words are included if they have at least ``min_length`` code points and occur ``n >= min_count``
    times. ``n_near`` counts the included words that differ by exactly one code point insertion,
    deletion or substitution. The most frequent of these, with ties broken by code-point order, is
    the word's ``form`` if ``form_n >= dominance * n``; otherwise both columns are null. ``root`` is
    found by following ``form`` transitively, and is the word itself if it has no form.

    Null and empty words are skipped, words are never truncated, other columns are ignored, and
    empty input returns no rows. ``cell_letters`` limits task size and does not affect the result.
    Task memory grows with alphabet size, so this is intended for alphabetic scripts.
    """
    if dominance <= 1:
        raise ValueError("The dominance must exceed 1, or forms could lead in circles.")
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary, vocab_size = materialize_counting(
        word_counts.filter(f"n >= {min_count} AND length(word) >= {max(min_length, 1)}")
    )
    dominant_expr = f"if(-best.negated_n >= {dominance} * n, best, NULL)"
    words = vocabulary.join(
        _find_neighbours(vocabulary, vocab_size, cell_letters), "word", "left"
    ).selectExpr(
        "word",
        f"{dominant_expr}.near AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"-{dominant_expr}.negated_n AS form_n",
    )
    words, num_variants = materialize_counting(words, "form IS NOT NULL")
    edges = words.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form AS parent"
    )
    roots = find_roots(edges, num_variants).selectExpr("node AS word", "root")
    return words.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


@dataclass(frozen=True)
class _Cells:
    """Top k-d tree levels per word length. Leaves are cells; a length with no tree is one cell."""

    alphabet: np.ndarray
    trees: dict[int, KdTree]

    @classmethod
    def fit(cls, vocabulary: DataFrame, vocab_size: int, cell_letters: int) -> "_Cells":
        """Fit cells of up to ``cell_letters`` letters. Sampling affects only the partitioning."""
        fraction = min(1.0, _SAMPLE_WORDS / max(vocab_size, 1))
        sample_df = vocabulary.filter(f"length(word) <= {_SAMPLE_LENGTH}").sample(
            fraction, seed=0
        )
        sample = sample_df.limit(2 * _SAMPLE_WORDS).toArrow()["word"].combine_chunks()
        groups = [words for _, words in _group_by_length(sample)]
        alphabet, trees = _alphabet(groups), {}
        for words in groups:
            length = words.shape[1]
            leaf_size = max(
                _MIN_SAMPLES_PER_CELL, int(fraction * cell_letters / length)
            )
            if len(words) > leaf_size:
                trees[length] = KdTree.build(letter_counts(words, alphabet), leaf_size)
        return cls(alphabet, trees)

    def route(self, batch: pa.RecordBatch) -> Columns:
        """Replicate each word once per assigned cell and role."""
        routes = []

        def add_routes(rows, length, cells, roles):
            routes.append(np.broadcast_arrays(rows, length, cells, roles))

        for rows, words in _group_by_length(batch["word"]):
            length, index_cells = words.shape[1], np.zeros(len(rows), int)
            query_idx, cells = self._reached(words, length, down=0, up=0)
            index_cells[query_idx] = cells
            add_routes(rows, length, index_cells, _INDEXED)
            # Both words of a pair reach each other's cell, so querying one direction is enough.
            query_idx, cells = self._reached(words, length, down=1, up=1)
            query_idx, cells = (
                query_idx[cells >= index_cells[query_idx]],
                cells[cells >= index_cells[query_idx]],
            )
            add_routes(
                rows[query_idx],
                length,
                cells,
                np.where(cells == index_cells[query_idx], _RESIDENT, _VISITOR),
            )
            query_idx, cells = self._reached(words, length - 1, down=1, up=0)
            add_routes(rows[query_idx], length - 1, cells, _VISITOR)
        rows, lengths, cells, roles = map(np.concatenate, zip(*routes))
        replicated_cols = {name: batch[name].take(rows) for name in ("word", "n")}
        return {"length": lengths, "cell": cells, "role": roles, **replicated_cols}

    def _reached(self, words: np.ndarray, length: int, down: int, up: int) -> tuple:
        if length not in self.trees:
            return np.arange(len(words)), np.zeros(len(words), int)
        return self.trees[length].leaves(letter_counts(words, self.alphabet), down, up)


def _find_neighbours(
    vocabulary: DataFrame, vocab_size: int, cell_letters: int
) -> DataFrame:
    """Return ``(word, n_near, best)`` for words with a neighbour at edit distance 1."""
    # Each word has several letters, so this yields several cells per core.
    cell_letters = min(
        cell_letters,
        max(_SMALL_INPUT_LETTERS, vocab_size // get_parallelism(vocabulary)),
    )
    cells = _Cells.fit(vocabulary, vocab_size, cell_letters)
    routed_df = map_batches(
        coalesce_for_row_count(vocabulary, vocab_size),
        cells.route,
        _ROUTED_SCHEMA,
        sized_by="word",
    )
    salted_df = _salt_skewed_cells(materialize(routed_df), cell_letters)
    schema = "word string, n_near long, near string, near_n long"
    matches = map_groups(salted_df, [*_CELL_KEY, *_JOIN_SIDES], _search_block, schema)
    return matches.groupBy("word").agg(
        F.expr("sum(n_near) AS n_near"),
        F.expr("min(struct(-near_n AS negated_n, near)) AS best"),
    )


def _salt_skewed_cells(routed_df: DataFrame, cell_letters: int) -> DataFrame:
    """Salt each oversized side of a cell into blocks and replicate the other side across them.

    Bounding boxes cannot separate anagrams, and even a small cell may receive very many queries.
    """
    max_salt_exprs = [
        F.expr(
            f"count_if({predicate}) DIV ({multiplier * cell_letters} DIV (length + 1) + 1) AS {name}"
        )
        for name, (predicate, multiplier) in _JOIN_SIDES.items()
    ]
    # Small enough to broadcast: fewer than one row per ``cell_letters`` routed letters.
    skewed_cells = (
        routed_df.groupBy(*_CELL_KEY)
        .agg(*max_salt_exprs)
        .filter(F.greatest(*_JOIN_SIDES) > 0)
    )
    salted_df = routed_df.join(F.broadcast(skewed_cells), _CELL_KEY, "left").fillna(
        0, list(_JOIN_SIDES)
    )
    for name, (predicate, _) in _JOIN_SIDES.items():
        salts_expr = f"if({predicate}, array(pmod(xxhash64(word), {name} + 1)), sequence(0, {name}))"
        salted_df = salted_df.withColumn(name, F.explode(F.expr(salts_expr)))
    return salted_df


def _search_block(block: pa.RecordBatch) -> Columns:
    """Return the neighbour count and most frequent neighbour of each matched word in the block."""
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    is_local_query = block["role"].to_numpy() == _RESIDENT
    n_near = np.zeros(len(block), np.int64)
    best_idx = np.full(len(block), len(block))
    for queries, matches in _find_one_edit_pairs(block):
        # Deduplicate pairs within the same cell, which match in both directions.
        keep_mask = ~is_local_query[queries] | (queries < matches)
        for word_idx, neighbour_idx in (
            (queries[keep_mask], matches[keep_mask]),
            (matches[keep_mask], queries[keep_mask]),
        ):
            np.add.at(n_near, word_idx, 1)
            np.minimum.at(best_idx, word_idx, neighbour_idx)
    (matched_idx,) = n_near.nonzero()
    return {
        "word": block["word"].take(matched_idx),
        "n_near": n_near[matched_idx],
        "near": block["word"].take(best_idx[matched_idx]),
        "near_n": block["n"].take(best_idx[matched_idx]),
    }


def _find_one_edit_pairs(
    block: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (query, indexed word) pairs at edit distance 1."""
    is_indexed = block["role"].to_numpy() == _INDEXED
    indexed_rows = np.flatnonzero(is_indexed)
    query_rows = np.flatnonzero(~is_indexed)
    if not len(indexed_rows) or not len(query_rows):
        return
    words = to_code_points(block["word"].take(indexed_rows))
    groups = list(_group_by_length(block["word"].take(query_rows)))
    index = WordIndex(words, _alphabet([words, *(queries for _, queries in groups)]))
    for rows, queries in groups:
        for query_idx, match_idx in index.near(queries):
            yield query_rows[rows[query_idx]], indexed_rows[match_idx]


def _group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group words by length and yield each group's row indices and code points."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, to_code_points(words.take(rows))


def _alphabet(groups: list[np.ndarray]) -> np.ndarray:
    return np.array(
        sorted({letter for words in groups for letter in np.unique(words)}), np.uint32
    )
