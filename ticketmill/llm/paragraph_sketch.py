"""Subtractable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraphs.

A paragraph is a non-blank line, trimmed of spaces and tabs, and a document is the set of its
paragraphs' 64-bit digests. Each digest is inserted into one cell in each of several hash tables.
A cell holds a count, the XOR of its digests and the XOR of their checksums. Subtracting one sketch
from another cancels all common paragraphs, however many there are. A pure cell, one left with a
single digest, can be decoded directly, and removing that digest makes further cells pure. If this
peeling fails to decode every cell, the comparison is retried with wider tables.

All operations are row-level built-in expressions, so no shuffle is needed. Sketches are sparse:
they store only non-empty cells, in ascending order.
"""

from pyspark.sql import DataFrame

from ticketmill.functions.quoting import Sql, literal

NUM_HASH_TABLES = 3
DEFAULT_WIDTH = 16

_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**48
_PEELING_STEPS = 48
_CELL_TYPE = "struct<cell: long, count: int, digests: long, checks: long>"
_EMPTY_CELLS = f"cast(array() AS array<{_CELL_TYPE}>)"


def sketch_documents(documents: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return ``(doc_id, sketch, fingerprint)`` per row; the fingerprint is the hex-encoded sketch.

    A sketch has at most ``NUM_HASH_TABLES * width`` cells regardless of text length. Equal texts
    have equal sketches, as do empty, blank and null texts. Duplicate rows and rows with a null
    ``doc_id`` get no special handling; other columns are ignored.
    """
    sketches = documents.selectExpr(
        "doc_id", f"{version('text', width)}.sketch AS sketch"
    )
    return sketches.selectExpr("*", f"{sketch_to_hex('sketch')} AS fingerprint")


def compare_versions(pairs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return ``(doc_id, removed, added, width, likeness)`` per ``(doc_id, old_text, new_text)``.

    See ``diff_versions``. Null texts are treated as empty, and each row is compared independently.
    """
    versions = pairs.selectExpr(
        "doc_id",
        f"{version('old_text', width)} AS old",
        f"{version('new_text', width)} AS new",
    )
    return versions.selectExpr(
        "doc_id", f"inline(array({diff_versions('old', 'new', width)}))"
    )


def version(text: Sql, width: int = DEFAULT_WIDTH) -> Sql:
    """Build a struct of the text's paragraph ``digests`` and their ``sketch``."""
    lines = f"split(coalesce({text}, ''), {literal(chr(10))})"
    paragraphs = (
        f"transform({lines}, line -> btrim(line, {literal(' ' + chr(9) + chr(13))}))"
    )
    digests = (
        f"array_distinct(transform(array_remove({paragraphs}, ''), p -> xxhash64(p)))"
    )
    return _let(
        "own",
        digests,
        f"named_struct('digests', own, 'sketch', {_build_sketch('own', width)})",
    )


def sketch_to_hex(sketch: Sql) -> Sql:
    """Hex-encode a sketch as its cell count followed by ``;cell:count:digests:checks`` per cell."""
    cell = "concat_ws(':', hex(c.cell), hex(c.count), hex(c.digests), hex(c.checks))"
    return f"concat_ws(';', hex(size({sketch})), transform({sketch}, c -> {cell}))"


def subtract(old: Sql, new: Sql, width: int | Sql = DEFAULT_WIDTH) -> Sql:
    """Decode the difference of two sketches, or return null if it is too large for their width.

    Each decoded cell has one paragraph's digest in ``digests``, and a ``count`` of 1 if the
    paragraph is only in the old sketch, or -1 if it is only in the new one.
    """
    negated = f"transform({new}, c -> {_cell_struct('c.cell', '-c.count', 'c.digests', 'c.checks')})"
    return _peel(_merge_cells(f"concat({old}, {negated})"), width)


def diff_versions(old: Sql, new: Sql, width: int = DEFAULT_WIDTH) -> Sql:
    """Diff two columns built by ``version``, retrying with wider sketches until decoding succeeds.

    Returns a struct of the sorted ``removed`` and ``added`` digests, the ``width`` that succeeded,
    and ``likeness``: the Jaccard similarity of the paragraph sets, 1 for two empty texts.
    """
    next_width = f"attempt.width * {_GROWTH_FACTOR}"
    old_entries = _entries(f"{old}.digests", "digest", "1", next_width)
    new_entries = _entries(f"{new}.digests", "digest", "-1", next_width)
    peeled = _peel(_merge_cells(f"concat({old_entries}, {new_entries})"), next_width)
    retry = f"named_struct('width', {next_width}, 'cells', {peeled})"
    first_attempt = subtract(f"{old}.sketch", f"{new}.sketch", width)
    removed, added = (
        f"sort_array(filter(done.cells, c -> c.count = {sign}).digests)"
        for sign in (1, -1)
    )
    old_size = f"size({old}.digests)"
    return f"""aggregate(
        sequence(1, {(_MAX_WIDTH // width).bit_length() // 2}),
        named_struct('width', {width}L, 'cells', {first_attempt}),
        (attempt, number) -> if(attempt.cells IS NULL, {retry}, attempt),
        done -> named_struct('removed', {removed}, 'added', {added}, 'width', done.width,
            'likeness', coalesce(try_divide(
                {old_size} - size(filter(done.cells, c -> c.count = 1)),
                {old_size} + size(filter(done.cells, c -> c.count = -1))), 1D)))"""


def _let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cell_struct(cell: Sql, count: Sql, digests: Sql, checksums: Sql) -> Sql:
    fields = (
        f"'cell', {cell}, 'count', {count}, 'digests', {digests}, 'checks', {checksums}"
    )
    return f"named_struct({fields})"


def _checksum(digest: Sql) -> Sql:
    return f"xxhash64({digest})"


def _entries(items: Sql, digest: Sql, count: Sql, width: int | Sql) -> Sql:
    """Build one entry per item and hash table. ``digest`` and ``count`` are evaluated per item."""
    cells = (
        _cell_struct(
            f"pmod(xxhash64({digest}, bigint({width}) + {table}), {width}) * {NUM_HASH_TABLES} + {table}",
            count,
            digest,
            _checksum(digest),
        )
        for table in range(NUM_HASH_TABLES)
    )
    lambda_var = digest.partition(".")[0]
    return f"flatten(transform({items}, {lambda_var} -> array({', '.join(cells)})))"


def _build_sketch(digests: Sql, width: int | Sql) -> Sql:
    return _merge_cells(_entries(digests, "digest", "1", width))


def _merge_cells(entries: Sql) -> Sql:
    """Aggregate the entries by cell and drop the cells that end up empty."""
    boundaries = """filter(sequence(0, size(entries)),
        i -> NOT get(entries, i - 1).cell <=> get(entries, i).cell)"""
    merged = _cell_struct(
        "b.cell", "a.count + b.count", "a.digests ^ b.digests", "a.checks ^ b.checks"
    )
    sums = f"""transform(slice(ends, 2, size(ends)), (end, k) -> aggregate(
        slice(entries, ends[k] + 2, end - ends[k] - 1), entries[ends[k]], (a, b) -> {merged}))"""
    non_empty = (
        f"filter({_let('ends', boundaries, sums)}, c -> c.checks <> 0 OR c.count <> 0)"
    )
    return _let("entries", f"sort_array({entries})", non_empty)


def _peel(cells: Sql, width: int | Sql) -> Sql:
    """Iteratively peel pure cells. Return the decoded entries, or null if any cells remain."""
    is_pure = f"abs(c.count) = 1 AND c.checks = {_checksum('c.digests')}"
    signed_digests = f"""flatten(transform(array(1, -1), sign -> transform(
        array_distinct(filter(pure, c -> c.count = sign).digests),
        single -> {_cell_struct('0L', 'sign', 'single', '0L')})))"""
    decoded = _let("pure", f"filter(state.cells, c -> {is_pure})", signed_digests)
    removals = _entries("singles", "found.digests", "-found.count", width)
    next_state = f"""named_struct('moving', size(singles) > 0,
        'cells', if(size(singles) = 0, state.cells, {_merge_cells(f"concat(state.cells, {removals})")}),
        'peeled', concat(state.peeled, singles))"""
    return f"""aggregate(
        sequence(1, {_PEELING_STEPS}),
        named_struct('moving', true, 'cells', {cells}, 'peeled', {_EMPTY_CELLS}),
        (state, step) -> if(state.moving, {_let('singles', decoded, next_state)}, state),
        state -> if(size(state.cells) = 0, state.peeled, NULL))"""
