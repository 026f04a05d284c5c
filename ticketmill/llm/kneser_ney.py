"""A trigram language model with interpolated modified Kneser-Ney smoothing, on sharded counts.

Each word is identified by a 42-bit hash. A trigram ``u v w`` is stored as ``v u w`` and sharded by
its middle word, the key shared by all bigram and trigram statistics that ``P(w | u v)`` needs.

That shard also has the unigram counts of ``v`` and of all words seen after it. For any other word,
``P(w | u v) / P(w)`` does not depend on ``P(w)``. The shard therefore returns that ratio times
``P(v)``. Every word of a text is a middle word exactly once, so a single join of the text's
trigrams with the shards is enough to score it.

To handle skew, a frequent middle word is split across a square grid of shards, where ``u`` selects
the row and ``w`` the column. Its contexts are aggregated by row and its bigrams by column, so no
task holds all of its preceding words or all of its following words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql
from ticketmill.llm.count_shuffle import (
    BUNDLE_SCHEMA,
    SOURCE_PARTITION_EXPR,
    ShuffleRouter,
    serialize_bundles,
    deserialize_bundles,
)
from ticketmill.llm.ragged import lengths_to_offsets, concat_ranges, run_starts
from ticketmill.llm.sparse_counts import (
    NUM_FOLDS,
    NO_FOLD,
    WORD_BITS,
    CountLookup,
    Records,
)
from ticketmill.llm.tasks import (
    Columns,
    cut_batches,
    iter_rows,
    map_batches,
    map_partitions,
    get_parallelism,
    configure_memory_reuse,
    stage_in_small_batches,
    stream_groups,
)
from ticketmill.llm.words import hash_texts, mix64
from ticketmill.scratch import materialize, observe_metrics

BEGIN, END = 0, 1
# Words are only hashed, so texts are read as bytes and need not be valid UTF-8.
TEXT_BYTES_EXPR = "binary(coalesce(text, '')) AS text"
# Bytes of text tokenized per batch, small enough to keep the arrays in the CPU cache.
CACHED_BYTES = 2**18

_NUM_WORD_IDS = 2**WORD_BITS
# The low bits of a middle word's id are its bucket, and each shard covers a range of buckets.
_NUM_BUCKETS = 2**28
_FOLD_EXPR = f"pmod(xxhash64(text), {NUM_FOLDS}) + 1 AS fold"
# Record kinds. A shard's five tables sort first, so they are loaded before any requests.
_WORDS, _MIDDLES, _BIGRAMS, _CONTEXTS, _TRIGRAMS, _REQUESTS, _SUMMARIES = range(7)
# Number of value columns in each of the five tables.
_WIDTHS = {_WORDS: 1, _MIDDLES: 4, _BIGRAMS: 1, _CONTEXTS: 4, _TRIGRAMS: 1}
# Each n-gram order is summarized by its total count and its counts of counts for 1 to 4 and 5+.
_SUMMARY_CLASSES = 5
# Used when an n-gram order has too little data to estimate discounts.
_FALLBACK_DISCOUNTS = (0, 0.5, 1, 1.5)
# Fixed-point scale for log probabilities, which makes their sums independent of summation order.
_SCALE = 2**24

# The remaining settings affect only how work is distributed. For load estimation: the words sampled
# per shard, the trigrams drawn from that sample, and the maximum hot words or shards to split.
_SAMPLED_PER_SHARD = 20_000
_DRAWN_PER_SHARD = 200
_MAX_SPLIT = 2**20
# Trigrams scored by one shard replica, as a multiple of the target shard size.
_LOAD_PER_COPY = 8
_SENT_AT_ONCE = 450_000
_SCORED_AT_ONCE = 15_000
_ANSWERS_AT_ONCE = 250_000


@dataclass(frozen=True)
class _ShardLayout:
    """Shared shards, partitioned by bucket, followed by one grid per ``frequent`` middle word."""

    shard_words: int
    fan_out: int
    shared_shards: int
    frequent: np.ndarray
    loads: np.ndarray

    @cached_property
    def sides(self) -> np.ndarray:
        """The side length of each square grid."""
        return np.ceil(np.sqrt(self.loads / self.shard_words)).astype(np.int64)

    @property
    def _buckets_per_shard(self) -> int:
        return _NUM_BUCKETS // self.shared_shards + 1

    @cached_property
    def _firsts(self) -> np.ndarray:
        return self.shared_shards + lengths_to_offsets(self.sides**2)

    @property
    def routes(self) -> ShuffleRouter:
        """The shuffle router for all shards."""
        return ShuffleRouter(int(self._firsts[-1]), self.fan_out)

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram."""
        middle, first, last = trigrams
        shards = _bucket(middle) // self._buckets_per_shard
        grids = np.searchsorted(
            _bucket_sort_keys(self.frequent), _bucket_sort_keys(middle)
        )
        (rows,) = (np.append(self.frequent, -1)[grids] == middle).nonzero()
        sides = self.sides[grids[rows]]
        shards[rows] = (
            self._firsts[grids[rows]] + first[rows] % sides * sides + last[rows] % sides
        )
        return shards

    def portions(self, max_ranges: int) -> Iterator[tuple[range, Sql]]:
        """Yield up to ``max_ranges`` load-balanced bucket ranges, each with its shard predicate."""
        buckets = _bucket(self.frequent)
        base_shards = buckets // self._buckets_per_shard
        cum_loads = lengths_to_offsets(
            self.shard_words + np.bincount(base_shards, self.loads, self.shared_shards)
        )
        boundaries = np.searchsorted(
            cum_loads, np.linspace(0, cum_loads[-1], max_ranges + 1)
        )
        for start, end in pairwise(np.unique(boundaries)):
            bucket_range = range(
                start * self._buckets_per_shard, end * self._buckets_per_shard
            )
            low, high = self._firsts[
                np.searchsorted(buckets, [bucket_range.start, bucket_range.stop])
            ]
            yield bucket_range, f"part >= {start} AND part < {end} OR part >= {low} AND part < {high}"

    def grid_of(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard ids in the same grid, row and column as ``shard``."""
        grid = np.searchsorted(self._firsts, shard, "right") - 1
        first_shard = self._firsts[grid]
        side = self.sides[grid]
        cells = first_shard + np.arange(side**2).reshape(side, side)
        row, column = divmod(shard - first_shard, side)
        return cells.ravel(), cells[row], cells[:, column]


@dataclass(frozen=True)
class _ModelParameters:
    """Global parameters shared by all shards. Arrays have one row per held-out fold."""

    discounts_by_order: dict[int, np.ndarray]
    unigram_totals: np.ndarray
    unknown_probabilities: np.ndarray

    def word_probabilities(self, counts: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities for the given continuation counts."""
        discounted = counts - self.discounts_by_order[1][folds, counts.clip(max=3)]
        return (
            discounted / self.unigram_totals[folds] + self.unknown_probabilities[folds]
        )

    def own_share(self, order, counts, totals, folds) -> np.ndarray:
        """Return the discounted n-gram probabilities, before interpolation."""
        discounted = counts - self.discounts_by_order[order][folds, counts.clip(max=3)]
        return discounted / totals.clip(1)

    def lower_share(self, order, context_stats, folds) -> np.ndarray:
        """Return the backoff weight of each context, which is 1 for an unseen context."""
        discounts = self.discounts_by_order[order]
        unseen = context_stats[0] == 0
        discount_mass = sum(
            discounts[:, n].take(folds) * context_stats[n] for n in (1, 2, 3)
        )
        return (discount_mass + unseen) / (context_stats[0] + unseen)


@dataclass(frozen=True)
class TrigramModel:
    """The model returned by ``train``. ``counts`` holds the count tables of every shard."""

    counts: DataFrame
    layout: _ShardLayout
    parameters: _ModelParameters

    def perplexity(
        self, documents: DataFrame, passes: int = 5, held_out: bool = False
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, perplexity)``, counting all words and the end-of-text token.

        An empty or null text is scored on its end token alone. Rows with the same ``doc_id``,
        including null, are scored together as one document. With ``held_out``, each text is scored
        as if the model had been trained without the fold that the text hashes to.

        The shards are joined in up to ``passes`` passes. Each pass rereads the texts, but every
        trigram and count is shuffled once, and only one pass's shuffle data is on disk at a time.
        """
        fold_expr = _FOLD_EXPR if held_out else f"{NO_FOLD} AS fold"
        rows = documents.selectExpr(
            "bigint(doc_id) AS doc_id", TEXT_BYTES_EXPR
        ).selectExpr("*", fold_expr)
        layout = self.layout
        max_load = _LOAD_PER_COPY * self.layout.shard_words
        hot_shards, num_words = _estimate_loads(
            rows, layout.shards_of, layout.shard_words, max_load
        )
        replicas = F.broadcast(
            hot_shards.selectExpr("key AS part", f"ceil(words / {max_load}) AS copies")
        )
        pass_ranges = layout.portions(min(passes, num_words // max_load + 1))
        router = ShuffleRouter(
            max(get_parallelism(rows), num_words // max_load), layout.fan_out
        )
        partial_scores = reduce(
            DataFrame.union,
            [self._score(rows, replicas, router, *p) for p in pass_ranges],
        )
        return partial_scores.groupBy("doc_id").agg(
            F.expr("sum(tokens) AS n_tokens"),
            F.expr(
                f"exp(-sum(log_probability) / {_SCALE} / sum(tokens)) AS perplexity"
            ),
        )

    def _score(
        self,
        rows: DataFrame,
        replicas: DataFrame,
        back: ShuffleRouter,
        buckets: range,
        shard_filter: Sql,
    ) -> DataFrame:
        """Compute per-document partial sums for one pass, replicating hot shards."""

        def with_replica_id(df: DataFrame, replica_expr: str) -> DataFrame:
            joined = df.join(replicas, "part", "left").fillna(1, ["copies"])
            return joined.selectExpr(*df.columns, f"{replica_expr} AS copy")

        emitted = map_partitions(
            rows, partial(_emit_score_requests, self.layout, buckets), BUNDLE_SCHEMA
        )
        requests = with_replica_id(
            self.layout.routes.deliver(emitted), f"{SOURCE_PARTITION_EXPR} % copies"
        )
        counts = with_replica_id(
            self.counts.filter(shard_filter), "explode(sequence(0, copies - 1))"
        )
        score_fn = partial(_score_requests, self.parameters, back)
        scores = stream_groups(
            counts.union(requests), ["part", "copy"], score_fn, BUNDLE_SCHEMA, ["kind"]
        )
        schema = "doc_id long, tokens long, log_probability long"
        sums = stream_groups(back.deliver(scores), ["part"], _aggregate_scores, schema)
        return stage_in_small_batches(sums)


def train(
    corpus: DataFrame, shard_words: int = 450_000, fan_out: int = 512
) -> TrigramModel:
    """Train a model on the ``text`` column, with about ``shard_words`` trigrams per shard.

    Each text is one word sequence, without normalization. Rows are not deduplicated. Empty input
    gives a uniform model. With more than ``fan_out`` shards, the shuffle runs in multiple stages.
    """
    rows = corpus.selectExpr(TEXT_BYTES_EXPR).selectExpr("text", _FOLD_EXPR)
    layout = _plan_layout(rows, shard_words, fan_out)
    router = layout.routes

    def map_groups(df: DataFrame, func: Callable) -> DataFrame:
        return stream_groups(df, ["part", "kind"], partial(func, layout), BUNDLE_SCHEMA)

    def map_bundles(df: DataFrame, func: Callable) -> DataFrame:
        def process_partition(batches):
            for row in iter_rows(batches):
                yield from func(layout, row["part"], Records.from_bytes(row["content"]))

        return map_partitions(df, process_partition, BUNDLE_SCHEMA)

    partial_counts = router.deliver(
        map_partitions(rows, partial(_count, layout), BUNDLE_SCHEMA)
    )
    trigrams = stage_in_small_batches(map_groups(partial_counts, _aggregate_trigrams))
    shared_filter = f"kind = {_TRIGRAMS} AND part < {layout.shared_shards}"
    tables = trigrams
    if len(layout.frequent):
        grid_trigrams = trigrams.filter(
            f"kind = {_TRIGRAMS} AND part >= {layout.shared_shards}"
        )
        marginals = map_groups(
            map_bundles(grid_trigrams, _emit_cell_marginals), _aggregate_grid_marginals
        )
        tables = trigrams.union(stage_in_small_batches(marginals))

    word_counts = router.deliver(
        map_bundles(
            tables.filter(f"{shared_filter} OR kind = {_BIGRAMS}"),
            _emit_partial_word_counts,
        )
    )
    tables = tables.union(
        stage_in_small_batches(
            router.deliver(map_groups(word_counts, _aggregate_word_counts))
        )
    )
    parameters = _estimate_parameters(tables.filter(f"kind = {_SUMMARIES}"))
    return TrigramModel(tables.filter(f"kind <> {_SUMMARIES}"), layout, parameters)


def extract_trigrams(
    texts: pa.Array, buckets: range = range(_NUM_BUCKETS)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``v u w`` trigram ending at each word or end token, and the count per text.

    Only trigrams whose middle word falls in ``buckets`` are included.
    """
    hashes, offsets = hash_texts(texts, before=2, after=1)
    ids = (hashes.view(np.int64) & _NUM_WORD_IDS - 1).clip(END + 1)
    ids[offsets[:-1]], ids[offsets[:-1] + 1], ids[offsets[1:] - 1] = BEGIN, BEGIN, END
    middle, first, last = ids[1:-1], ids[:-2], ids[2:]
    bucket = _bucket(middle)
    (selected,) = (
        (bucket >= buckets.start) & (bucket < buckets.stop) & (last != BEGIN)
    ).nonzero()
    sizes = np.diff(np.searchsorted(selected, offsets))
    return np.array([words.take(selected) for words in (middle, first, last)]), sizes


def compute_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute the discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if counts_of_counts.all():
        n1, n2, *_ = counts_of_counts
        k = np.arange(1, 4)
        ratios = counts_of_counts[1:] / counts_of_counts[:-1]
        discounts = k - (k + 1) * n1 / (n1 + 2 * n2) * ratios
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.array(_FALLBACK_DISCOUNTS)


def _estimate_loads(
    rows: DataFrame,
    key_fn: Callable[[np.ndarray], np.ndarray],
    shard_words: int,
    heavy: int,
) -> tuple[DataFrame, int]:
    """Sample to estimate ``(key, words)`` for keys above ``heavy`` trigrams, and the total load."""
    fraction = min(1.0, _SAMPLED_PER_SHARD / shard_words)
    step = math.ceil(fraction * shard_words / _DRAWN_PER_SHARD)

    def sample_keys(batch):
        trigrams, _ = extract_trigrams(batch["text"])
        mask = np.random.default_rng(0).random(trigrams.shape[1]) * step < 1
        return dict(zip(("key", "times"), np.unique_counts(key_fn(trigrams[:, mask]))))

    sampled = map_batches(
        rows.sample(fraction, seed=0), sample_keys, "key long, times long"
    )
    loads = sampled.groupBy("key").agg(
        F.expr(f"bigint(sum(times) * {step / fraction}D) AS words")
    )
    loads, observation = observe_metrics(loads, total="coalesce(sum(words), 0)")
    hot_keys = materialize(loads.filter(f"words > {heavy}")).orderBy(
        F.desc("words"), "key"
    )
    return hot_keys.limit(_MAX_SPLIT), observation.get["total"]


def _plan_layout(rows: DataFrame, shard_words: int, fan_out: int) -> _ShardLayout:
    hot_words, num_words = _estimate_loads(
        rows, itemgetter(0), shard_words, heavy=shard_words
    )
    ids, loads = (column.to_numpy() for column in hot_words.toArrow())
    order = np.argsort(_bucket_sort_keys(ids))
    ids, loads = ids[order], loads[order]
    shared_shards = max(
        2 * get_parallelism(rows), math.ceil((num_words - loads.sum()) / shard_words)
    )
    return _ShardLayout(shard_words, fan_out, shared_shards, ids, loads)


def _extract_records(
    extract: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    """Extract a task's records in cache-sized batches and buffer them for the shuffle."""
    configure_memory_reuse()
    return Records.gather(
        map(extract, cut_batches(batches, CACHED_BYTES)), _SENT_AT_ONCE
    )


def _count(
    layout: _ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def extract_occurrences(batch: pa.RecordBatch) -> Records:
        trigrams, sizes = extract_trigrams(batch["text"])
        return Records.of(trigrams, np.repeat(batch["fold"].to_numpy(), sizes), 1)

    for records in _extract_records(extract_occurrences, batches):
        counts = records.by_first_word()
        yield layout.routes.send(_TRIGRAMS, counts, layout.shards_of(counts.words))


def _aggregate_trigrams(
    _: _ShardLayout, key: tuple, rows: Iterator[dict]
) -> Iterator[Columns]:
    shard = key[0]
    trigrams = Records.sum(deserialize_bundles(rows))
    yield serialize_bundles(_TRIGRAMS, {shard: trigrams.by_first_word().to_bytes()})
    yield serialize_bundles(_SUMMARIES, {shard: _summarize_counts(trigrams).to_bytes()})


def _emit_cell_marginals(
    layout: _ShardLayout, shard: int, trigrams: Records
) -> Iterator[Columns]:
    """Emit a grid cell's partial context counts for its row and bigram counts for its column."""
    trigrams, (_, row, column) = trigrams.summed(), layout.grid_of(shard)
    yield serialize_bundles(_CONTEXTS, {row[0]: trigrams.tallies(2).to_bytes()})
    yield serialize_bundles(
        _BIGRAMS, {column[0]: trigrams.continuations(0, 2).to_bytes()}
    )


def _aggregate_grid_marginals(
    layout: _ShardLayout, key: tuple, rows: Iterator[dict]
) -> Iterator[Columns]:
    """Sum the counts of a grid row or column and replicate the result to each of its cells."""
    first_shard, kind = key
    content, (_, row, column) = Records.sum(
        deserialize_bundles(rows)
    ).to_bytes(), layout.grid_of(first_shard)
    for cell in row if kind == _CONTEXTS else column:
        yield serialize_bundles(kind, {cell: content})


def _emit_partial_word_counts(
    layout: _ShardLayout, shard: int, counts: Records
) -> Iterator[Columns]:
    """Emit a shard's partial word counts, tagged with the shard that needs each total.

    ``counts`` holds a shared shard's trigrams or a grid cell's bigrams. All cells of a column have
    the same bigrams, so only the first counts them. That cell also emits the middle word's records
    for the whole grid.
    """
    router = layout.routes

    def request_totals(words: Records, requester: np.ndarray | int) -> Columns:
        tagged = Records.of(words.words, words.folds, *words.values, requester)
        return router.send(
            _WORDS, tagged, words.words[0] // (_NUM_WORD_IDS // router.parts + 1)
        )

    if shard < layout.shared_shards:
        bigrams = counts.summed().continuations(0, 2)
        grid = np.array([shard])
        is_first = True
    else:
        grid, _, column = layout.grid_of(shard)
        bigrams, is_first = counts, shard == column[0]
    next_words = bigrams.continuations(1)
    yield request_totals(
        Records(next_words.words, next_words.folds, next_words.values * is_first), shard
    )
    if not is_first:
        return
    middle_ids = np.unique(_to_middle_word_ids(bigrams.words[0]))
    yield request_totals(
        Records.of(np.tile(middle_ids, len(grid))[None], NO_FOLD, 0), grid
    )
    yield router.send(_SUMMARIES, _summarize_counts(bigrams), shard)
    if shard >= layout.shared_shards:
        stats = bigrams.tallies(1)
        replicated = stats.take(np.tile(np.arange(len(stats)), len(grid)))
        yield router.send(_MIDDLES, replicated, np.repeat(grid, len(stats)))


def _aggregate_word_counts(
    layout: _ShardLayout, key: tuple, rows: Iterator[dict]
) -> Iterator[Columns]:
    """Send each shard the word totals it requested. Other record kinds are summed and forwarded."""
    part, kind = key
    if kind != _WORDS:
        yield layout.routes.send(kind, Records.sum(deserialize_bundles(rows)), part)
        return
    tagged = Records.join(list(deserialize_bundles(rows)))
    totals = Records(tagged.words, tagged.folds, tagged.values[:1]).summed()
    starts = run_starts(totals.words[0])
    word_indices = np.searchsorted(totals.words[0, starts], tagged.words[0])
    request_keys = np.sort(tagged.values[1] * len(starts) + word_indices)
    requesters, word_indices = np.divmod(
        request_keys[run_starts(request_keys)], len(starts)
    )
    sizes = np.diff(starts, append=len(totals))[word_indices]
    responses = totals.take(concat_ranges(starts[word_indices], sizes))
    yield layout.routes.send(_WORDS, responses, np.repeat(requesters, sizes))
    yield layout.routes.send(_SUMMARIES, _summarize_counts(totals), part)


def _bucket(ids: np.ndarray) -> np.ndarray:
    return ids & _NUM_BUCKETS - 1


def _bucket_sort_keys(ids: np.ndarray) -> np.ndarray:
    """Map word ids one-to-one to keys that sort by bucket."""
    return _bucket(ids) * (_NUM_WORD_IDS // _NUM_BUCKETS) + ids // _NUM_BUCKETS


def _to_middle_word_ids(ids: np.ndarray) -> np.ndarray:
    """Map ``BEGIN`` to ``END`` for unigram lookups, since ``END`` is never a middle word itself."""
    return ids.clip(END)


def _summarize_counts(counts: Records) -> Records:
    """Return the total and the counts of counts, keyed by n-gram order in place of a word id."""
    return counts.tallies(0, _SUMMARY_CLASSES)


def _estimate_parameters(summaries: DataFrame) -> _ModelParameters:
    """Estimate discounts and unigram totals. The driver collects one merged summary per core."""
    zero = Records.of(np.array([[1]]), NO_FOLD, *[0] * (_SUMMARY_CLASSES + 1))

    def sum_partition(batches):
        yield {
            "content": [
                Records.sum([zero, *deserialize_bundles(iter_rows(batches))]).to_bytes()
            ]
        }

    sums = map_partitions(
        summaries.coalesce(get_parallelism(summaries)), sum_partition, "content binary"
    )
    totals = CountLookup(Records.sum([zero, *deserialize_bundles(sums.collect())]))
    folds = np.arange(NUM_FOLDS + 1)
    stats = {n: totals.get([np.full(len(folds), n)], folds).T for n in (1, 2, 3)}
    discounts = {
        n: np.array([compute_discounts(row[1:5]) for row in stats[n]]) for n in stats
    }
    unigram_totals = stats[1][:, 0].clip(1)
    n_words = stats[1][:, 1:]
    discount_mass = (
        n_words * discounts[1][:, np.arange(1, _SUMMARY_CLASSES + 1).clip(max=3)]
    ).sum(axis=1)
    # Spread the discounted mass uniformly over the vocabulary plus one unknown word.
    unknown_probs = (
        np.where(discount_mass > 0, discount_mass, 1)
        / unigram_totals
        / (n_words.sum(axis=1) + 1)
    )
    return _ModelParameters(discounts, unigram_totals, unknown_probs)


def _emit_score_requests(
    layout: _ShardLayout, buckets: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit the trigrams to score in one pass, each tagged with its document."""

    def build_requests(batch: pa.RecordBatch) -> Records:
        trigrams, sizes = extract_trigrams(batch["text"], buckets)
        doc_columns = (
            batch["fold"],
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
        )
        return Records.of(
            trigrams, *(np.repeat(column, sizes) for column in doc_columns)
        )

    for records in _extract_records(build_requests, batches):
        yield layout.routes.send(_REQUESTS, records, layout.shards_of(records.words))


def _score_requests(
    parameters: _ModelParameters, back: ShuffleRouter, _: tuple, rows: Iterator[dict]
) -> Iterator[Columns]:
    """Load a shard's tables, which sort first, then score requests and emit per-document sums."""
    tables = {}
    for kind, group in groupby(rows, itemgetter("kind")):
        if kind != _REQUESTS:
            tables |= _index(
                kind,
                Records.sum(deserialize_bundles(group)),
                in_grid=_BIGRAMS in tables,
            )
            continue
        shard = _ModelShard(tables, parameters)
        requests = Records.gather(deserialize_bundles(group), _SCORED_AT_ONCE)
        sums = (_sum_log_probs(records, shard.factors(records)) for records in requests)
        for records in Records.gather(sums, _ANSWERS_AT_ONCE):
            yield back.send(
                _REQUESTS, records, mix64(records.words[0].view(np.uint64)) % back.parts
            )


def _sum_log_probs(requests: Records, factors: np.ndarray) -> Records:
    """Count tokens and sum log factors for each run of requests from the same document."""
    doc_keys = requests.values
    log_probs = np.rint(np.log(factors) * _SCALE).astype(np.int64)
    starts = np.flatnonzero(
        np.append(True, (doc_keys[:, 1:] != doc_keys[:, :-1]).any(axis=0))
    )
    doc_ids, is_null = doc_keys.take(starts, 1)
    sums = np.diff(starts, append=len(log_probs)), np.add.reduceat(log_probs, starts)
    return Records.of(doc_ids[None], is_null, *sums)


def _aggregate_scores(_: int, rows: Iterator[dict]) -> Iterator[Columns]:
    for records in Records.gather(deserialize_bundles(rows), 4 * _ANSWERS_AT_ONCE):
        doc_ids = pa.array(records.words[0], mask=records.folds.astype(bool))
        sums = pa.table([doc_ids, *records.values], ["doc_id", "tokens", "logs"])
        sums = sums.group_by("doc_id", use_threads=False)
        sums = sums.aggregate([("tokens", "sum"), ("logs", "sum")])
        yield {
            "doc_id": sums["doc_id"].combine_chunks(),
            "tokens": sums["tokens_sum"].combine_chunks(),
            "log_probability": sums["logs_sum"].combine_chunks(),
        }


def _index(kind: int, records: Records, in_grid: bool) -> dict[int, CountLookup]:
    """Build a lookup table. Outside a grid, derive three more from trigrams to save storage."""
    tables = {kind: CountLookup(records)}
    if kind == _TRIGRAMS and not in_grid:
        tables[_CONTEXTS] = CountLookup(records.tallies(2))
        bigrams = records.continuations(0, 2)
        tables |= {
            _BIGRAMS: CountLookup(bigrams),
            _MIDDLES: CountLookup(bigrams.tallies(1)),
        }
    return tables


class _ModelShard:
    """The lookup tables of one shard. It has few middle words, so their terms are precomputed."""

    def __init__(self, tables: dict[int, CountLookup], parameters: _ModelParameters):
        for kind in _WIDTHS.keys() - tables.keys():
            tables[kind] = CountLookup(
                Records.of(np.zeros((1, 0), int), 0, *[0] * _WIDTHS[kind])
            )
        self._tables = tables
        self._parameters = parameters
        # One entry per middle word and fold. The last id is a sentinel for unknown words.
        ids = np.append(tables[_MIDDLES].single_words, _NUM_WORD_IDS)
        middle_ids = np.repeat(ids, NUM_FOLDS + 1)
        folds = np.tile(np.arange(NUM_FOLDS + 1), len(ids))
        stats = tables[_MIDDLES].get([middle_ids], folds)
        (counts,) = tables[_WORDS].get([_to_middle_word_ids(middle_ids)], folds)
        self._totals = stats[0].copy()
        self._to_unigram = parameters.lower_share(2, stats, folds)
        self._of_middle = parameters.word_probabilities(counts, folds)

    def factors(self, requests: Records) -> np.ndarray:
        """Return ``P(w | u v) / P(w) * P(v)`` for each trigram."""
        tables = self._tables
        parameters = self._parameters
        (middle, first, last), folds = requests.words, requests.folds.astype(np.intp)
        entries = tables[_MIDDLES].numbers([middle]) * (NUM_FOLDS + 1) + folds
        backoff = np.ones(len(folds))
        totals = np.zeros(len(folds))
        rows, stats = tables[_CONTEXTS].known([middle, first], folds)
        backoff[rows], totals[rows] = (
            parameters.lower_share(3, stats, folds[rows]),
            stats[0],
        )
        ratios = backoff * self._to_unigram[entries]

        # The discounted bigram and trigram terms are nonzero only if the bigram was seen.
        seen, (bigram_counts,) = tables[_BIGRAMS].known([middle, last], folds)
        words = requests.words.take(seen, 1)
        seen_folds = folds[seen]
        (trigram_counts,) = tables[_TRIGRAMS].get(words, seen_folds)
        (unigram_counts,) = tables[_WORDS].get(words[2:], seen_folds)
        bigram_probs = parameters.own_share(
            2, bigram_counts, self._totals[entries[seen]], seen_folds
        )
        higher_order_probs = (
            parameters.own_share(3, trigram_counts, totals[seen], seen_folds)
            + bigram_probs * backoff[seen]
        )
        ratios[seen] += higher_order_probs / parameters.word_probabilities(
            unigram_counts, seen_folds
        )
        return ratios * self._of_middle[entries]
