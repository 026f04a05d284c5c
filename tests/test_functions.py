"""Edge-case tests for cell-level conversions. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ticketmill.functions import json_text, lists, missing, money, times, words
from ticketmill.functions.quoting import literal, quoted


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts a conversion maps each input to its expected output."""

    def assert_conversion(conversion, cases, input_type="string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {input_type}"
        )
        outputs = [
            row[0]
            for row in input_df.coalesce(1).selectExpr(conversion("value")).collect()
        ]
        assert [(value, output) for (value, _), output in zip(cases, outputs)] == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_conversion
    spark.conf.unset("spark.sql.ansi.enabled")


def test_local_time(check):
    valid = {
        "2024-03-01": datetime(2024, 2, 29, 21),
        "2018-01-15T02:30:00": datetime(2018, 1, 14, 23, 30),
        "2024-03-10 05:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-01t03:00:00.00z": datetime(2024, 3, 1),
        "2024-03-01T03:00:00.9999999999": datetime(2024, 3, 1, 0, 0, 0, 999999),
        "2024-03-01T08:30:00+05:30": datetime(2024, 3, 1),
        "2024-03-01T00:00:00-00:30": datetime(2024, 2, 29, 21, 30),
        "2024-03-01T00:00:00.5-18:00": datetime(2024, 3, 1, 15, 0, 0, 500000),
        "1678-01-01T03:00:00": datetime(1678, 1, 1),
        "2261-12-31T03:00:00": datetime(2261, 12, 31),
    }
    invalid = [
        *(
            None,
            "",
            "2024",
            "2024-3-1",
            "2023-02-29",
            "1677-12-31",
            "2262-01-01",
            "2024-03-01Z",
        ),
        *(" 2024-03-01", "2024-03-01\n", "2024-03-01T03:00", "2024-03-01T24:00:00"),
        *("2024-03-01T03:00:60", "2024-03-01T03:00:00.", "2024-03-01T03:00:00+18:01"),
    ]
    check(times.local_time, valid | dict.fromkeys(invalid))


def test_local_seconds_floors_to_whole_seconds(check):
    cases = {
        "2024-03-01T02:30:15.987": datetime(2024, 2, 29, 23, 30, 15),
        "1960-01-01T12:00:00.9+01:00": datetime(1960, 1, 1, 8),
    }
    check(times.local_seconds, cases)


def test_local_date_with_custom_offset(check):
    cases = {
        "2024-03-01T22:59:59Z": date(2024, 3, 1),
        "2024-03-01T23:00:00Z": date(2024, 3, 2),
    }
    check(lambda text: times.local_date(text, offset_hours=1), cases)


def test_dayfirst(check):
    invalid = [
        None,
        "",
        "5/3/2024",
        "31/02/2024",
        "2024-03-05",
        " 05/03/2024",
        "01/01/0000",
    ]
    timestamp_str = "10/03/2024 02:30:00"
    date_str = "05/03/2024"
    check(
        times.dayfirst_date,
        {date_str: date(2024, 3, 5)} | dict.fromkeys([*invalid, timestamp_str]),
    )
    check(
        times.dayfirst_timestamp,
        {timestamp_str: datetime(2024, 3, 10, 2, 30)}
        | dict.fromkeys([*invalid, date_str, f"{date_str} 24:00:00"]),
    )


def test_decimal_number(check):
    valid = {"R$ 150,50": 150.5, "R$ 9,90\t": 9.9, "-7,25": -7.25, "1.234": 1.234}
    valid |= {",5": 0.5, "5.": 5.0, "+1e3": 1000.0, "1R$2": 12.0, "1e308": 1e308}
    invalid = [
        None,
        "",
        "R$",
        "1.234,56",
        "12d",
        "1_000",
        "NaN",
        "Infinity",
        "1e999",
        "- 1",
        "٣",
    ]
    check(
        lambda text: money.decimal_number(money.strip_currency(text)),
        valid | dict.fromkeys(invalid),
    )


def test_exact_amount(check):
    valid = {
        "1.234": "1234",
        "1.23": "1.23",
        "-1.234.567,8": "-1234567.8",
        " +7,05 ": "7.05",
    }
    invalid = ["1,234", "1.234.5", "1234.567", ".5", "5.", "1e3", "1" + "0" * 16]
    amounts = {text: Decimal(amount) for text, amount in valid.items()}
    check(money.exact_amount, amounts | dict.fromkeys(invalid))


def test_only_exact_na_markers_are_blanked(check):
    cases = {"n/a": "", "N/A": "", None: "", "N/a": "N/a", " n/a": " n/a", "0": "0"}
    check(missing.blank_not_applicable, cases)


def test_tag_slots(check):
    cases = [
        (None, [""]),
        ([], [""]),
        (["d'água", None, "[vip] x"], ["dágua", "vipx"]),
        (["a,b", "", '"c"'], ["a", "b", "", '"c"']),
    ]
    check(lists.tag_slots, cases, "array<string>")


def test_links(check):
    inputs = [None, [], [(3,), (None,), None, (0,), (3,), (1,)]]
    links_type = "array<struct<id: bigint>>"
    check(
        lists.hierarchy_role, list(zip(inputs, ["Filho", "Pai", "Filho"])), links_type
    )
    check(lists.linked_ids_text, list(zip(inputs, ["", "", "3, 0, 3, 1"])), links_type)
    check(lists.linked_ids, list(zip(inputs, [None, [], [3, 1]])), links_type)


def test_is_object_accepts_only_a_single_strict_json_object(check):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"seal": 1}']
    invalid = [
        *(
            None,
            "",
            "null",
            "[]",
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1} x',
            '{"a": 1}{"a": 1}',
        ),
        *(
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
            '{"a": 01}',
            '{"a": "\n"}',
            '{}, "seal": 1} x',
        ),
    ]
    check(
        json_text.is_object, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_type_mismatch_does_not_affect_other_fields(check):
    cases = {
        '{"n": "7", "t": 12}': (None, "12"),
        '{"N": 1, "t": "x"}': (None, "x"),
        "[]": None,
    }
    check(lambda text: json_text.parse_or_null(text, "n bigint, t string"), cases)


def test_member_types(check):
    long_text = '\\"' * 50_000
    cases = {
        '{"a": "1", "b": 1, "c": "{}", "\\"d": {"e": 1}, "": [], "f": false, "a": null}': [
            ("a", "string"),
            ("b", "number"),
            ("c", "string"),
            ('"d', "object"),
            ("", "array"),
            ("f", "boolean"),
            ("a", "null"),
        ],
        f'{{"long": "{long_text}"}}': [("long", "string")],
    }
    check(lambda text: json_text.member_types(json_text.shape(text)), cases)


def test_words_ignore_case_accents_and_unicode_form(check):
    cases = {" GERAÇÃO de geração 12": ["geracao", "de", "12"], None: []}
    check(words.distinct_words, cases)


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    text = "a`b'c\\d.e (ç)/"
    result_df = spark.range(1).selectExpr(f"{literal(text)} AS {quoted(text)}")
    assert result_df.first().asDict() == {text: text}
