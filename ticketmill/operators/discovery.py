"""Infer a schema from parsed JSON objects and flatten them into typed columns.

Every row is scanned, so even a key that occurs once becomes a column. Tasks reduce their rows to
distinct pairs of key and value type, and only those are collected to the driver. Spark's built-in
``schema_of_variant_agg`` is not used because it loses the nested keys of a value that is an object
in some rows and another type in others.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ticketmill.functions import variants
from ticketmill.functions.quoting import Sql, quoted
from ticketmill.scratch import materialize, short_lived

# Beyond this limit, keys are assumed to be data (such as ids), with too many for a column each.
MAX_KEYS = 5000

KeyPath = tuple[str, ...]

_NULL_VARIANT = "CAST(NULL AS variant)"
_CELL_FIELDS = {"double": "number_value", "json": "json_value"}


@dataclass(frozen=True)
class FlatColumn:
    """A flattened column, populated from the first of its ``paths`` present in a row.

    ``stored_as`` is ``name``, with a numeric suffix if it would collide with another name in Spark.
    ``kinds`` lists the types of its non-null values.
    """

    name: str
    stored_as: str
    kinds: Sequence[str]
    paths: Sequence[KeyPath]

    @property
    def type(self) -> str:
        """The first compatible type of ``string``, ``boolean``, ``bigint``, ``double`` or ``json``."""
        for compatible_types in (
            ("string",),
            ("boolean",),
            ("bigint",),
            ("double", "bigint"),
        ):
            if set(self.kinds) <= set(compatible_types):
                return compatible_types[0]
        return "json"


def discover_columns(
    df: DataFrame,
    expand_keys: Collection[str],
    reserved: Collection[str] = (),
    known: Sequence[FlatColumn] = (),
) -> list[FlatColumn]:
    """Infer columns from the objects in ``payload``. ``df`` should be materialized to files.

    Each top-level key becomes a column. A key in ``expand_keys`` instead yields a column for every
    non-object value nested in it, at any depth, named like ``key_outer.inner``. When paths map to the
    same name, the shallowest in each row takes precedence. No column is stored under a ``reserved`` name.

    Previously discovered ``known`` columns come first, followed by new columns sorted by name.
    """
    types_by_path = _discover_key_paths(df, expand_keys)
    paths_by_name = defaultdict(list)
    for path in sorted(types_by_path, key=lambda path: (len(path), path)):
        paths_by_name[_path_to_column_name(path)].append(path)
    types_by_name = {
        name: types_by_path[paths[0]] for name, paths in paths_by_name.items()
    }
    # Values shadowed by a shallower path are excluded from type inference.
    if collisions := {
        name: paths for name, paths in paths_by_name.items() if len(paths) > 1
    }:
        resolved_df = _extract_paths(df, (), list(collisions.values()))
        type_exprs = [
            f"collect_set({variants.kind(value)})" for value in resolved_df.columns
        ]
        types_by_name |= dict(
            zip(collisions, resolved_df.selectExpr(*type_exprs).first())
        )

    columns = {column.name: column for column in known}
    used_names = {
        name.casefold()
        for name in ("", *reserved, *(column.stored_as for column in known))
    }
    for name, paths in sorted(paths_by_name.items()):
        column = columns.get(name) or FlatColumn(
            name, _reserve_unique_name(name, used_names), (), ()
        )
        merged_types = sorted({*column.kinds, *types_by_name[name]} - {"void"})
        columns[name] = replace(column, kinds=merged_types, paths=paths)
    return list(columns.values())


def flatten(
    df: DataFrame, keys: Sequence[str], columns: Sequence[FlatColumn]
) -> DataFrame:
    """Select ``keys`` and the typed columns without a shuffle. ``json`` columns hold JSON text."""

    def cast_value(value: Sql, column: FlatColumn) -> Sql:
        if column.type == "json":
            return f"nullif(to_json({value}), 'null')"
        return f"CAST({value} AS {column.type})"

    extracted_df = _extract_paths(df, keys, [column.paths for column in columns])
    typed_df = extracted_df.selectExpr(
        *map(quoted, keys), *map(cast_value, extracted_df.columns[len(keys) :], columns)
    )
    return typed_df.toDF(*keys, *(column.stored_as for column in columns))


def unpivot_cells(
    flat_df: DataFrame, keys: Sequence[str], columns: Sequence[FlatColumn]
) -> DataFrame:
    """Unpivot the output of ``flatten`` into a fixed schema with one row per non-null cell.

    The keys are followed by ``column_name``, ``column_type`` and the value: doubles in
    ``number_value``, JSON in ``json_value`` and anything else in ``text_value``.
    """

    def build_cell_struct(value: Sql, name: str, column_type: str) -> Sql:
        fields = defaultdict(
            lambda: "NULL", {_CELL_FIELDS.get(column_type, "text_value"): value}
        )
        return f"""struct({_key_literal(name)} AS column_name, '{column_type}' AS column_type,
            string({fields["text_value"]}) AS text_value,
            double({fields["number_value"]}) AS number_value,
            string({fields["json_value"]}) AS json_value)"""

    aliases = [f"_value{index}" for index in range(len(columns))]
    cells = [
        build_cell_struct(alias, column.name, column.type)
        for alias, column in zip(aliases, columns)
    ]
    cells_sql = ", ".join(cells or [build_cell_struct("NULL", "", "string")])
    return (
        flat_df.toDF(*keys, *aliases)
        .selectExpr(*map(quoted, keys), f"inline(array({cells_sql}))")
        .filter(
            "text_value IS NOT NULL OR number_value IS NOT NULL OR json_value IS NOT NULL"
        )
    )


def _discover_key_paths(
    df: DataFrame, expand_keys: Collection[str]
) -> dict[KeyPath, set[str]]:
    """Collect the value types at each path that becomes a column, in one pass per nesting level."""
    roots = df.selectExpr("CAST(array() AS array<string>) AS path", "payload AS value")
    top_level_types = _collect_types_by_path(_explode_members(roots), MAX_KEYS)
    types_by_path = {
        path: types
        for path, types in top_level_types.items()
        if path[0] not in expand_keys
    }
    pending = [
        key for key in expand_keys if "object" in top_level_types.get((key,), ())
    ]
    if not pending:
        return types_by_path

    values = _extract_paths(df, (), [[(key,)] for key in pending])
    pairs = (
        f"array({_key_literal(key)}), {value}"
        for key, value in zip(pending, values.columns)
    )
    objects = values.selectExpr(
        f"stack({len(pending)}, {', '.join(pairs)}) AS (path, value)"
    )
    with short_lived():
        while pending:
            members = _explode_members(materialize(objects))
            level_types = _collect_types_by_path(members, MAX_KEYS - len(types_by_path))
            types_by_path |= {
                path: leaf_types
                for path, types in level_types.items()
                if (leaf_types := types - {"object"})
            }
            pending = [path for path, types in level_types.items() if "object" in types]
            objects = members.filter("kind = 'object'").drop("kind")
    return types_by_path


def _explode_members(objects: DataFrame) -> DataFrame:
    """Explode each ``(path, value)`` object into one ``(path, value, kind)`` row per direct member."""
    entries = objects.selectExpr(
        "path", f"explode({variants.object_to_map('value')}) AS (key, value)"
    )
    return entries.selectExpr(
        "array_append(path, key) AS path", "value", f"{variants.kind('value')} AS kind"
    )


def _collect_types_by_path(
    members: DataFrame, max_paths: int
) -> dict[KeyPath, set[str]]:
    pairs = members.select("path", "kind").distinct()
    rows = (
        pairs.groupBy("path")
        .agg({"kind": "collect_set"})
        .limit(max_paths + 1)
        .collect()
    )
    if len(rows) > max_paths:
        raise ValueError(
            f"The payloads have over {MAX_KEYS} keys, such as {_path_to_column_name(rows[0][0])!r}."
        )
    return {tuple(path): set(types) for path, types in rows}


def _extract_paths(
    df: DataFrame, keys: Sequence[str], path_groups: Sequence[Sequence[KeyPath]]
) -> DataFrame:
    """Select ``keys`` and, for each path group, the value at the first path present in the row.

    Each parent object is converted to a map once. Below the top level, object values count as missing.
    """
    parents = {
        path[:depth]
        for paths in path_groups
        for path in paths
        for depth in range(len(path))
    }
    aliases = {
        parent: f"_object{index}" for index, parent in enumerate(sorted(parents))
    }

    def get_value(path: KeyPath) -> Sql:
        return f"{aliases[path[:-1]]}[{_key_literal(path[-1])}]" if path else "payload"

    def get_candidate(path: KeyPath) -> Sql:
        value = get_value(path)
        return (
            f"if({variants.object_to_map(value)} IS NULL, {value}, NULL)"
            if len(path) > 1
            else value
        )

    for depth in sorted(set(map(len, parents))):
        level_exprs = {
            name: get_value(path)
            for path, name in aliases.items()
            if len(path) == depth
        }
        df = df.selectExpr(
            "*",
            *(f"{variants.object_to_map(v)} AS {n}" for n, v in level_exprs.items()),
        )
    value_exprs = [
        f"coalesce({', '.join(map(get_candidate, paths)) or _NULL_VARIANT})"
        for paths in path_groups
    ]
    return df.selectExpr(
        *map(quoted, keys), *(f"{v} AS _value{n}" for n, v in enumerate(value_exprs))
    )


def _path_to_column_name(path: Sequence[str]) -> str:
    return f"{path[0]}_{'.'.join(path[1:])}" if len(path) > 1 else path[0]


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Reserve and return a case-insensitively unique name, adding a numeric suffix if needed."""
    unique_name, suffix = name, 1
    while unique_name.casefold() in used_names:
        suffix += 1
        unique_name = f"{name}#{suffix}"
    used_names.add(unique_name.casefold())
    return unique_name


def _key_literal(key: str) -> Sql:
    """Encode a key as a hex SQL literal to prevent SQL injection and variable substitution."""
    return f"string(X'{key.encode().hex()}')"
