"""Test single-pass JSON parsing and flattening of undeclared keys, using synthetic payloads."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.building import NOON, make_response_row, version
from tests.comparing import read_latest_report, get_physical_plan, collect_sorted_rows
from ticketmill.operators import discovery
from ticketmill.operators.payloads import (
    variant_parsing_context,
    with_declared_fields,
    with_payload,
)
from ticketmill.plans.extract.landing import read_ticket_json
from ticketmill.plans.transform.evolving import flatten_evolving_payloads
from ticketmill.sources.datasets import read_table

INVALID_JSON_OBJECTS = [
    *[
        "",
        "null",
        "[]",
        "7",
        "[{}]",
        "<html>",
        '{"a": 1',
        '{"a": [1',
        '{"a": "',
        '{"a": 1,}',
    ],
    *[
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{},1",
        "{}]",
        "{} // note",
        "{'a': 1}",
        '{"a": NaN}',
    ],
]


def reference_flatten(document):
    cells = {
        key: value
        for key, value in document.items()
        if key not in ("owner", "createdBy")
    }
    level = [(f"{key}_", document.get(key)) for key in ("owner", "createdBy")]
    while level := [
        (prefix, value) for prefix, value in level if isinstance(value, dict)
    ]:
        children = [
            (prefix + key, value) for prefix, obj in level for key, value in obj.items()
        ]
        cells = {
            name: value for name, value in children if not isinstance(value, dict)
        } | cells
        level = [(f"{name}.", value) for name, value in children]
    return {name: value for name, value in cells.items() if value is not None}


def reference_infer_type(values):
    types = {type(value) for value in values}
    if types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        return "bigint"
    if types <= {int, float}:
        return "double"
    return "boolean" if types == {bool} else "string" if types == {str} else "json"


def reference_cells(data_dir):
    columns = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/service_versions.parquet").to_pylist():
        try:
            document = json.loads(row["body"] or "", parse_constant=int)
        except ValueError:
            continue
        for name, value in reference_flatten(
            document if isinstance(document, dict) else {}
        ).items():
            columns[name][row["version_id"]] = value
    converters = {"double": float, "bigint": str, "boolean": json.dumps}
    return {
        (version_id, name): (
            dtype,
            converters[dtype](value) if dtype in converters else value,
        )
        for name, values in columns.items()
        for dtype in [reference_infer_type(values.values())]
        for version_id, value in values.items()
    }


def collect_cells(df):
    cells = {}
    for version_id, name, dtype, text, number, json_text in df.collect():
        assert (version_id, name) not in cells and [text, number, json_text].count(
            None
        ) == 2
        value = {"double": number, "json": json.loads(json_text or "null")}.get(
            dtype, text
        )
        cells[version_id, name] = dtype, value
    return cells


def test_payload_requires_single_complete_json_object(spark):
    valid = ["{}", ' \n{"a":\n [1, {"b": "}"}]}\t ', '{"a": 1, "a": 2}']
    df = spark.createDataFrame(
        [(b,) for b in [*INVALID_JSON_OBJECTS, None, *valid]], "body string"
    )
    with variant_parsing_context(spark):
        parsed_df = with_payload(df)
        rows = collect_sorted_rows(
            parsed_df.filter("payload IS NOT NULL").selectExpr("to_json(payload)")
        )
    assert sorted(rows) == [('{"a":2}',), ('{"a":[1,{"b":"}"}]}',), ("{}",)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_type_mismatch_nulls_only_affected_field_and_json_is_parsed_once(spark, capsys):
    bodies = [
        '{"n": 5, "flag": true, "text": 12, "links": [{"id": 1}, {"id": "2"}, null, {}]}',
        '{"n": "5", "flag": "true", "Text": "other key", "links": "[]"}',
        '{"n": 5.5, "flag": 1, "text": {"a": [1]}, "links": []}',
    ]
    schema = "n bigint, flag boolean, text string, links array<struct<id: bigint>>"
    with variant_parsing_context(spark):
        parsed_df = with_payload(
            spark.createDataFrame(enumerate(bodies), "k int, body string")
        )
        typed_df = with_declared_fields(parsed_df.filter("payload IS NOT NULL"), schema)
        assert collect_sorted_rows(typed_df, "k", "n", "flag", "text", "links") == [
            (0, 5, True, "12", [(1,), (None,), None, (None,)]),
            (1, None, None, None, None),
            (2, None, None, '{"a":[1]}', []),
        ]
        plan = get_physical_plan(typed_df, capsys)
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_landed_documents_preserve_undeclared_keys(spark, folder, output_dir):
    body = {
        "id": 4,
        "stoppedTime": "soon",
        "owner": {"email": "a@desk.example"},
        "protocol": 9,
    }
    folder.add(
        detail_responses=[
            make_response_row(1, 1, 4, body),
            make_response_row(2, 1, 4, '{"id": 4} x'),
        ]
    )
    read_ticket_json(spark, folder.path, output_dir=output_dir)
    documents_df = read_table(spark, output_dir, "documents").selectExpr(
        "id", "stoppedTime", "payload:owner.email::string", "to_json(payload)"
    )
    [(*typed_values, payload)] = documents_df.collect()
    assert (typed_values, json.loads(payload)) == ([4, None, "a@desk.example"], body)
    assert collect_sorted_rows(read_table(spark, output_dir, "corrupt_bodies")) == [
        (2, '{"id": 4} x')
    ]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_flattening_matches_reference_implementation(spark, data_dir):
    assert collect_cells(flatten_evolving_payloads(spark, data_dir)) == reference_cells(
        data_dir
    )


def test_handles_special_keys_name_collisions_and_mixed_types(
    spark, folder, output_dir
):
    special_keys = [
        "",
        "version_id",
        "Status",
        "status",
        "a.b",
        "`x`",
        "it's",
        "${y}",
        "nº",
        "_value0",
    ]
    documents = [
        dict.fromkeys(special_keys, "text") | {"owner": dict.fromkeys(special_keys, 1)},
        {
            "owner_email": None,
            "owner": {"email": [], "a.b": 2, "a": {"b": "deeper", "c": {}}},
        },
        {
            "owner": {"email": "x", "base": {"shift": {"on": {"call": True}}}},
            "createdBy": "nobody",
        },
        {
            "owner": {"base": "none", "a.b": {"c": 1}, "a": {"b": 3}},
            "createdBy": {},
            "void": None,
        },
        {
            "whole": -(2**63),
            "huge": 2**63,
            "point": 1.0,
            "mixed": "1",
            "nested": {"a": 1},
        },
        {
            "whole": 0,
            "huge": 1,
            "point": 2,
            "mixed": 1,
            "nested": "null",
            "empty": "",
            "list": [],
        },
    ]
    bodies = [
        *map(json.dumps, documents),
        '{"twice": "a", "twice": 1e2}',
        "{}",
        *INVALID_JSON_OBJECTS,
    ]
    folder.add(
        service_versions=[version(n, 1, NOON, body) for n, body in enumerate(bodies)]
        * 2
    )
    result = flatten_evolving_payloads(spark, folder.path, output_dir=output_dir)
    assert collect_cells(result) == reference_cells(folder.path)

    flat_df = read_table(spark, output_dir, "flat_payloads")
    assert flat_df.count() == len(documents) + 2
    expected = {
        "owner_a.b": "bigint",
        "owner_email": "string",
        "point": "double",
        "void": "string",
    }
    assert expected.items() <= dict(flat_df.dtypes).items()
    renamed = read_latest_report(output_dir)["stored_as"]
    assert (renamed["status"], renamed["version_id"]) == ("status#2", "version_id#2")
    quarantined = collect_sorted_rows(
        read_table(spark, output_dir, "unreadable_payloads")
    )
    assert sorted(quarantined) == list(
        enumerate(INVALID_JSON_OBJECTS, len(documents) + 2)
    )


def test_schema_evolves_across_runs(spark, folder, output_dir, stop_before_commit):
    def run_flatten(*versions):
        folder.add(service_versions=versions)
        result = flatten_evolving_payloads(spark, folder.path, output_dir=output_dir)
        assert collect_cells(result) == reference_cells(folder.path)
        report = read_latest_report(output_dir)
        return report["new_columns"], report["retyped_columns"]

    def get_data_files():
        return set(read_table(spark, output_dir, "flat_payloads").inputFiles())

    assert run_flatten() == ([], [])
    assert run_flatten(*(version(n, n, NOON, {"rating": 3}) for n in range(500))) == (
        ["id", "rating"],
        [],
    )
    original_files = get_data_files()
    stop_before_commit("flat_payloads", 3)
    with pytest.raises(InterruptedError):
        run_flatten(
            version(-1, 1, NOON, {"Rating": "A", "owner": {"badge": 7}}),
            version(-2, 1, NOON, "{"),
        )
    assert run_flatten() == (["Rating", "owner_badge"], [])
    assert original_files < get_data_files()
    assert collect_sorted_rows(
        read_table(spark, output_dir, "unreadable_payloads")
    ) == [(-2, "{")]
    assert run_flatten(version(500, 1, NOON, {"rating": 3.5})) == ([], ["rating"])


def test_raises_when_key_limit_is_exceeded(spark, folder, monkeypatch):
    monkeypatch.setattr(discovery, "MAX_KEYS", 5)
    folder.add(
        service_versions=[version(n, 1, NOON, {"owner": {n: 1}}) for n in range(9)]
    )
    with pytest.raises(ValueError, match="over 5 keys"):
        flatten_evolving_payloads(spark, folder.path)
