"""Upserts and change detection for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql, listed, literal, quoted, struct_of
from ticketmill.operators.sequences import RunningAggregate, with_running_aggregates

ACTIONS = ("inserted", "updated", "unchanged")


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes`` into ``target``, replacing rows with matching keys and inserting the rest.

    Without ``version_cols``, a change always overwrites the target, even with nulls or older
    values. With them, a change whose version is lower than the target's is ignored. Multiple
    changes to one key are all kept, so deduplicate a change log with ``get_latest_per_key`` first.
    Columns missing from either side are filled with null. Both inputs are read more than once.
    """
    target = target.unionByName(changes.limit(0), allowMissingColumns=True)
    if version_cols:
        target_versions = target.selectExpr(
            *[f"{quoted(key)} AS _key{i}" for i, key in enumerate(keys)],
            f"{struct_of(version_cols)} AS _version",
        )
        keys_match = " AND ".join(
            f"{quoted(key)} = _key{i}" for i, key in enumerate(keys)
        )
        is_stale = F.expr(f"{keys_match} AND {struct_of(version_cols)} < _version")
        changes = changes.join(target_versions, is_stale, "left_anti")
    unchanged_df = target.join(
        changes.selectExpr(*map(quoted, keys)), list(keys), "left_anti"
    )
    merged_df = unchanged_df.unionByName(changes, allowMissingColumns=True)
    return merged_df.selectExpr(*map(quoted, target.columns))


def with_upsert_action(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column to ``changes`` with the effect each row's upsert would have."""
    row_hash = fingerprint(changes.columns)
    target_hashes = target.selectExpr(*map(quoted, keys), f"{row_hash} AS _held")
    action_expr = f"{_upsert_action_expr('_held', row_hash)} AS action"
    return (
        changes.join(target_hashes, list(keys), "left")
        .selectExpr("*", action_expr)
        .drop("_held")
    )


def replay_actions(
    target: DataFrame,
    change_log: DataFrame,
    keys: Sequence[str],
    order: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compute each change log row's ``action`` as if rows were upserted sequentially by ``order``.

    The result keeps the keys and the log columns not in ``compare_cols``. The ``order`` column
    must not contain nulls.
    """
    output_cols = [
        quoted(name)
        for name in change_log.columns
        if name in keys or name not in compare_cols
    ]
    row_hash = f"{fingerprint(compare_cols)} AS _content"
    # Target rows have a null order value, so they sort before the log rows with the same key.
    history_df = change_log.selectExpr(*output_cols, row_hash).unionByName(
        target.selectExpr(*map(quoted, keys), row_hash), allowMissingColumns=True
    )
    return (
        with_running_aggregates(
            history_df, keys, [order], _held=RunningAggregate("last", "_content")
        )
        .filter(f"{quoted(order)} IS NOT NULL")
        .selectExpr(
            *output_cols, f"{_upsert_action_expr('_held', '_content')} AS action"
        )
    )


def with_differences(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each change's target row as ``old`` and its changed column names as ``differing``.

    Both are null for a new key. Comparison is null-safe, and NaN equals NaN.
    """
    compare_cols = [name for name in target.columns if name not in keys]
    # With few changed keys, Spark applies this semi join at the scan and shuffles only the matches.
    matched_df = target.join(
        changes.selectExpr(*map(quoted, keys)), list(keys), "left_semi"
    )
    old_df = matched_df.selectExpr(
        *map(quoted, keys), f"{struct_of(compare_cols)} AS old"
    )
    changed_names = ", ".join(
        f"if({quoted(name)} <=> old.{quoted(name)}, NULL, {literal(name)})"
        for name in compare_cols
    )
    diff_expr = (
        f"if(old IS NULL, NULL, array_compact(array({changed_names}))) AS differing"
    )
    return changes.join(old_df, list(keys), "left").selectExpr("*", diff_expr)


def fingerprint(columns: Sequence[str]) -> Sql:
    """Build a 64-bit hash of ``columns``, so comparing wide rows shuffles only 8 bytes per row.

    Spark's hash skips nulls, so their positions are hashed too. Hashes are used only to label and
    count changes; they never determine which rows a table contains.
    """
    null_flags = ", ".join(f"isnull({quoted(name)})" for name in columns)
    return f"xxhash64({listed(columns)}, {null_flags})"


def _upsert_action_expr(old_hash: Sql, new_hash: Sql) -> Sql:
    return f"""CASE WHEN {old_hash} IS NULL THEN 'inserted'
        WHEN {old_hash} = {new_hash} THEN 'unchanged' ELSE 'updated' END"""
