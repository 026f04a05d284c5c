"""Test per-key ordered operators against brute-force results, with skewed keys chunked."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.comparing import assert_same_rows
from ticketmill.operators import sequences
from ticketmill.operators.sequences import (
    RunningAggregate,
    collapse_runs,
    with_running_aggregates,
)
from ticketmill.operators.statistics import exact_median
from ticketmill.operators.temporal import (
    merge_periods,
    asof_join,
    with_min_event_within,
)

pytestmark = pytest.mark.usefixtures("tiny_pieces")

KEYS = ["hot"] * 6 + ["a", "b", "c", None]
START = datetime(2024, 3, 10)


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def log(dice):
    return [
        (dice.choice(KEYS), n, dice.choice([None, 1, 1, 1, 1, 2])) for n in range(200)
    ]


def test_running_aggregates(spark, log):
    result = with_running_aggregates(
        spark.createDataFrame(log, "key string, n int, value int"),
        ["key"],
        ["n"],
        total=RunningAggregate("sum", "value"),
        least=RunningAggregate("min", "value"),
        previous=RunningAggregate("last", "value"),
        overall=RunningAggregate("sum", "value", whole_key=True),
    )
    expected = []
    for key, n, value in log:
        prior = [v for k, m, v in log if k == key and m < n and v is not None]
        running = (sum(prior), min(prior), prior[-1]) if prior else (None, None, None)
        expected.append(
            (key, n, value, *running, sum(v or 0 for k, _, v in log if k == key))
        )
    assert_same_rows(result.collect(), expected)


def test_collapse_runs(spark, log):
    df = spark.createDataFrame(log, "key string, n int, value int")
    runs_df = collapse_runs(df, ["key"], ["n"], ["value"])
    expected = []
    for key in set(KEYS):
        key_rows = [row for row in log if row[0] == key]
        runs = [
            [n for _, n, _ in run] for _, run in groupby(key_rows, lambda row: row[2])
        ]
        for run_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], [None]]), 1):
            expected.append((key, run_no, len(run), run[0], run[-1], next_run[0]))
    result = runs_df.select(
        "key", "run_no", "length", "head.n", "tail.n", "following.n"
    )
    assert_same_rows(result.collect(), expected)


def test_skewed_key_with_burst_is_split_into_small_chunks(spark):
    spark.conf.set(sequences.CHUNK_ROWS_SETTING, "100")
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, 0, id) key", "if(id = 0, -1e15, id) time"
    )
    unsplit_df, chunked_df = sequences.split_skewed_keys(df, ["key"], ["time"])
    chunk_sizes = [
        row["count"] for row in chunked_df.groupBy("key", "_piece").count().collect()
    ]
    assert max(chunk_sizes) < 1000
    assert unsplit_df.filter("key = 0").isEmpty()
    assert sum(chunk_sizes) + unsplit_df.count() == 30_000


def test_exact_median(spark, dice):
    rows = [
        (dice.choice(KEYS), dice.choice([None, *map(float, range(30))]))
        for _ in range(150)
    ]
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 2.0)]
    result = exact_median(
        spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
    )
    groups = {
        key: [v for k, v in rows if k == key and v is not None] for key, _ in rows
    }
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_asof_join_matches_latest_prior_event(spark, dice):
    times = [None, *range(15)]
    rows = [
        (dice.choice("aaab"), n, dice.choice(times), dice.choice(times))
        for n in range(60)
    ]
    df = spark.createDataFrame(rows, "key string, id int, asked int, happened int")
    probes_df = df.selectExpr("key", "asked AS time", "id")
    events_df = df.selectExpr("key", "happened AS time", "id")
    result = asof_join(probes_df, events_df, ["key"], "time", identity="id")

    def find_prior_event_id(key, probe_id, as_of):
        candidates = [(time, n) for k, n, _, time in rows if k == key and n != probe_id]
        prior = [
            (time, n)
            for time, n in candidates
            if None not in (time, as_of) and time < as_of
        ]
        return max(prior)[1] if prior else None

    expected = [(n, find_prior_event_id(key, n, as_of)) for key, n, as_of, _ in rows]
    assert_same_rows(result.select("id", "match.id").collect(), expected)


def test_min_event_within_window(spark, dice):
    def make_events(count):
        return [
            (dice.choice("aab"), n, START + timedelta(minutes=dice.randint(0, 90)))
            for n in range(count)
        ]

    probes = make_events(60)
    events = make_events(40)
    span = timedelta(minutes=10)
    schema = "key string, n int, time timestamp_ntz"
    input_dfs = [spark.createDataFrame(rows * 2, schema) for rows in (probes, events)]
    result = with_min_event_within(*input_dfs, ["key"], "time", span)
    expected = [
        (
            n,
            min(
                (m for k, m, t in events if k == key and time <= t <= time + span),
                default=None,
            ),
        )
        for key, n, time in probes
    ]
    assert_same_rows(result.select("n", "match.n").collect(), expected)


def test_merges_periods_with_gaps_of_at_most_one_day(spark):
    def make_period(start_hour, end_hour, weight=1):
        return (
            "k",
            START + timedelta(hours=start_hour),
            START + timedelta(hours=end_hour),
            weight,
        )

    rows = [
        make_period(0, 100),
        make_period(1, 2),
        make_period(30, 31),
        make_period(124, 125),
        make_period(149.001, 150),
    ]
    schema = "key string, first timestamp_ntz, last timestamp_ntz, weight bigint"
    result = merge_periods(
        spark.createDataFrame(rows, schema), ["key"], "first", "last", "weight"
    )
    assert_same_rows(
        result.collect(), [make_period(0, 125, 4), make_period(149.001, 150)]
    )
