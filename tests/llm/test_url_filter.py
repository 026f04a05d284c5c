"""Tests for URL rules and path templates. All URLs are synthetic."""

import math
import random
from collections import defaultdict

import pytest

from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import with_conflicting_columns
from ticketmill.llm.queries import URL_RULES, url_verdicts
from ticketmill.llm.url_filter import Rule, apply_rules, classify_urls


def create_pages_df(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def reference_purities(examples, depth=0):
    """Recursively compute path purities from ``(path, is_bad)`` pairs. Numeric segments are IDs."""

    def get_labels(group):
        return [is_bad for _, is_bad in group if is_bad is not None]

    terminal_examples = [example for example in examples if len(example[0]) == depth]
    purity = (sum(get_labels(terminal_examples)) + 0.8) / (
        len(get_labels(terminal_examples)) + 4
    )
    by_segment = defaultdict(list)
    pools = defaultdict(list)
    branches = defaultdict(list)
    for path, is_bad in examples:
        if len(path) > depth:
            by_segment["*" if path[depth].isdigit() else path[depth]].append(
                (path, is_bad)
            )
    for labels in map(get_labels, by_segment.values()):
        if len(labels) >= 5:
            pools[2 * sum(labels) > len(labels)].append(labels)
    for segment, group in by_segment.items():
        labels = get_labels(group)
        branch = segment if len(group) >= 5 else "*"
        if len(labels) >= 5 and len(pool := pools[2 * sum(labels) > len(labels)]) > 1:
            rate = sum(map(sum, pool)) / sum(map(len, pool))
            if abs(sum(labels) - rate * len(labels)) - 0.5 <= 2 * math.sqrt(
                len(labels) * rate * (1 - rate)
            ):
                branch = id(pool)
        branches[branch] += group
    purities = {path: purity for path, _ in terminal_examples}
    for group in branches.values():
        purities |= reference_purities(group, depth + 1)
    return purities


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://a.net:80/es/": ("a.net:80", "/es/", None),
        "x/y://ÉA.net/fr/\n?u=http://b.com/": ("Éa.net", "/fr/\n", "net/fr/"),
        "://net/es": ("net", "/es", None),
        "example.com/en/": ("", "", None),
    }
    rows = (
        apply_rules(create_pages_df(spark, cases), URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.path, row.rule) for row in rows] == list(cases.values())
    assert [row.verdict for row in rows[:5]] == [
        "allow",
        "block",
        "allow",
        "allow",
        None,
    ]


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/b/")]
    assert collect_sorted_rows(
        apply_rules(create_pages_df(spark, ["http://a.org/b/"]), rules), "verdict"
    ) == [("block",)]


def test_templates_are_generalized_and_merged_per_host(spark):
    def make_examples(pattern, total, bad_count):
        return [
            (f"http://shop.example/{pattern.format(n)}", n < bad_count)
            for n in range(total)
        ]

    labelled = [
        *make_examples("tag/word{}/feed", 30, 30),
        *make_examples("search/term{}/feed", 20, 19),
        *make_examples("forum/{}", 12, 7),
        *make_examples("story/{}.html", 40, 1),
        *make_examples("cart/{}", 3, 3),
        ("http://shop.example/cart/9", None),
    ]
    urls = [
        "http://shop.example/tag/unseen/feed",
        "http://shop.example/search/other/feed?x=1",
        "http://shop.example/forum/2024-01-31",
        "http://shop.example/story/0f8fad5b-d9cb-469f.html",
        "http://shop.example/cart/77",
        "http://other.example/tag/unseen/feed",
    ]
    labelled = with_conflicting_columns(
        spark.createDataFrame(labelled, "url string, bad boolean")
    )
    rows = (
        classify_urls(create_pages_df(spark, urls), labelled=labelled)
        .orderBy("page_id")
        .collect()
    )
    assert [(row.template, row.verdict, row.purity) for row in rows] == [
        ("/#like:forum/*/feed", "block", pytest.approx(49.8 / 54)),
        ("/#like:forum/*/feed", "block", pytest.approx(49.8 / 54)),
        ("/forum/*", "allow", pytest.approx(7.8 / 16)),
        ("/story/*.html", "allow", pytest.approx(1.8 / 44)),
        ("/cart/*", "allow", pytest.approx(3.8 / 7)),
        ("/**", "allow", pytest.approx(0.2)),
    ]


def test_mixed_label_branches_are_split_at_any_depth(spark):
    prefixes = [
        "http://near.example/a/b/c/d/e/f",
        "http://far.example" + "/a" * 300 + "/user{0}/x",
    ]
    patterns = [
        f"{prefix}/{category}/{{0}}"
        for prefix in prefixes
        for category in ("spam", "docs")
    ]
    labelled = [(url.format(n), "spam" in url) for url in patterns for n in range(20)]
    labelled = spark.createDataFrame(labelled, "url string, bad boolean").coalesce(2)
    classified_df = classify_urls(
        create_pages_df(spark, [url.format(99) for url in patterns]), labelled=labelled
    )
    assert [
        (row.template, row.verdict)
        for row in classified_df.orderBy("page_id").collect()
    ] == [
        ("/a/b/c/d/e/f/spam/*", "block"),
        ("/a/b/c/d/e/f/docs/*", "allow"),
        ("/a" * 300 + "/*/x/spam/*", "block"),
        ("/a" * 300 + "/*/x/docs/*", "allow"),
    ]


def test_purities_match_recursive_reference(spark):
    rng, examples = random.Random(2), []
    for _ in range(1500):
        segments = [
            rng.choice(["a", "a", "b", "c", "7", f"r{rng.random()}"]) for _ in range(4)
        ]
        path = tuple(segments[: rng.randint(0, 4)])
        is_bad = rng.random() < 0.1 + 0.8 * ("b" in path)
        examples.append((path, None if "c" in path[:2] else is_bad))
    urls = [("http://a.example/" + "/".join(path), is_bad) for path, is_bad in examples]
    labelled_df = spark.createDataFrame(urls, "url string, bad boolean").coalesce(2)
    classified_df = classify_urls(
        create_pages_df(spark, [url for url, _ in urls[:500]]), labelled=labelled_df
    )
    expected = reference_purities(
        examples + [(path, None) for path, _ in examples[:500]]
    )
    purities = [row.purity for row in classified_df.orderBy("page_id").collect()]
    assert purities == pytest.approx([expected[path] for path, _ in examples[:500]])


def test_stored_labels_block_only_their_branch_at_any_depth(spark, tmp_path):
    prefixes = [
        f"http://d{depth}.example" + "/a" * (depth - 1) for depth in (2, 6, 7, 300)
    ]
    spam = [(f"{prefix}/spam/{n}", True) for prefix in prefixes for n in range(20)]
    labelled_df = spark.createDataFrame(spam, "url string, bad boolean")
    labelled_df.write.parquet(str(tmp_path / "url_labels.parquet"))
    urls = [
        f"{prefix}/{category}/{n}"
        for prefix in prefixes
        for category in ("spam", "docs")
        for n in range(40)
    ]
    create_pages_df(spark, urls).write.parquet(str(tmp_path / "pages.parquet"))
    rows = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    expected = [(None, "block" if "spam" in url else "allow") for url in urls]
    assert [(row.rule, row.verdict) for row in rows] == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    deep_url = "http://a.net" + "/fr" * 20_000
    rows = [(1, None), (2, ""), (None, "http://"), (3, deep_url), (3, deep_url)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert_same_rows(
        classified_df.select("page_id", "host", "verdict").collect(),
        [
            (1, "", "allow"),
            (2, "", "allow"),
            (None, "", "allow"),
            *[(3, "a.net", "block")] * 2,
        ],
    )
    assert classify_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_sample_rule_verdicts_match_definition(spark, sample):
    verdicts_df = url_verdicts(spark, sample).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_definition(verdicts_df, "url_rule_verdicts", sample)
