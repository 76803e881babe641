"""Tests for type coercion, JSON handling and dates. The invalid values and malformed JSON are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir import Settings, Slot
from feedweir.functions.coerce import coerce
from feedweir.functions.dates import timestamp_ntz_lit, resolve_request_date
from feedweir.functions.json import fingerprint
from feedweir.functions.text import clean_flag
from tests.model.payloads import comparable, convert, parse
from tests.support import evaluate

CONVERSIONS = {
    "int": {
        "12.0": 12,
        " 1.2e1 ": 12,
        "-0": 0,
        "007": 7,
        "1.5": None,
        "2147483648": None,
        "-2147483648": -(2**31),
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "9007199254740993.0": 9007199254740993,
        "1.000000000000000000000000000000000000000001": None,
        "1e-99999999": None,
        "0e99999999999": 0,
    },
    "double": {
        "+.5": 0.5,
        "1e3": 1000.0,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "12f": None,
        "1,234.50": None,
    },
    "decimal(38,10)": {
        "12345678901234567890.25": Decimal("12345678901234567890.25"),
        "1e28": None,
        "1e-99999999": 0,
    },
    "string": {" padded ": " padded ", "": None, "\xa0\t\r\n": None, None: None},
    "timestamp_ntz": {
        "/Date(1700000000000)/": datetime(2023, 11, 14, 22, 13, 20),
        "/Date(-1)/": None,
        "/Date(1+0530)/": None,
        "/Date(99999999999999999999)/": None,
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-02-29": datetime(2024, 2, 29),
        "2023-02-29": None,
        "2024-02-29T10:00:00Z": None,
    },
}


@pytest.mark.parametrize("data_type", CONVERSIONS)
def test_conversion(spark, data_type):
    cases = CONVERSIONS[data_type]
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, cases, lambda text: coerce(text, data_type)),
                strict=True,
            )
        )
        == cases
    )


def test_coerce_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        coerce("text", "boolean")


_NUMBER_LIKE_PATTERN = r" ?[+-]?[0-9]{0,20}\.?[05]{0,3}([eE][+-]?[0-9]{1,2})?[ f]?"


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.from_regex(_NUMBER_LIKE_PATTERN, fullmatch=True), min_size=60))
def test_numeric_coercion_matches_exact_arithmetic(spark, texts):
    types = ("int", "bigint", "double", "decimal(38,10)")
    converted = evaluate(
        spark,
        texts,
        lambda text: f"struct({', '.join(coerce(text, dtype) for dtype in types)})",
    )
    assert list(map(tuple, converted)) == [
        tuple(convert(text, dtype)[0] for dtype in types) for text in texts
    ]


def test_fingerprint_ignores_only_formatting(spark):
    groups = [
        [
            '{"a":1000,"b":{"x":"é","y":[1,2]}}',
            ' {"b": {"y": [1.0, 2], "x": "\\u00e9"},\n "a": 1e3}',
        ],
        ['{"a":1000,"b":{"x":"é","y":[2,1]}}'],
        ["0.00000025", "2.5e-7", "25E-8 "],
        ["0", "-0.0", "0e5"],
        ["1", "1." + "0" * 50],
        ["9007199254740993"],
        ["9007199254740992"],
        ['{"a":"1e3,"}'],
        ['{"a":"1000,"}'],
        ['{"a":1}'],
        ['{"a":"1"}'],
        ['{"A":1}'],
        ['{"a":1,"b":null}'],
        ["null"],
        ['"null"'],
    ]
    digests = iter(
        evaluate(spark, [text for group in groups for text in group], fingerprint)
    )
    digests_by_group = [{next(digests) for _ in group} for group in groups]
    assert all(len(group) == 1 and None not in group for group in digests_by_group)
    assert len(set().union(*digests_by_group)) == len(groups)


def test_fingerprint_is_null_for_invalid_json(spark):
    texts = [
        None,
        "",
        " ",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        "1,2",
        "[1],",
        "{'a':1}",
        "NaN",
        "01",
        "01e1",
        '"a\tb"',
    ]
    assert evaluate(spark, texts, fingerprint) == [None] * len(texts)


_JSON_STRATEGY = st.recursive(
    st.sampled_from([None, True, 1, 1.0, 1e22, 10**22, 1e-7, "1", "é"]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("ab"), children),
    max_leaves=3,
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(_JSON_STRATEGY, min_size=60))
def test_fingerprints_match_iff_json_values_are_equal(spark, values):
    texts = [
        json.dumps(value, **style)
        for value in values
        for style in ({}, {"indent": 1, "ensure_ascii": False})
    ]
    normalized = [comparable(parse(text)) for text in texts]
    digests = evaluate(spark, texts, fingerprint)
    assert (
        len(set(digests))
        == len(set(normalized))
        == len(set(zip(digests, normalized, strict=True)))
    )


def test_clean_flag_trims_whitespace_and_uppercases(spark):
    assert evaluate(spark, ["a", "\tO\xa0", " ", None, "x y"], clean_flag) == [
        "A",
        "O",
        None,
        None,
        "X Y",
    ]


def test_timestamp_ntz_lit_preserves_time_in_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    assert spark.range(1).select(timestamp_ntz_lit(timestamp)).first()[0] == timestamp


def test_request_date_prefers_override_then_config_then_today():
    today = date(2024, 3, 30)
    assert resolve_request_date("01022024", "02022024", today) == date(2024, 2, 1)
    assert resolve_request_date(None, " 02022024 ", today) == date(2024, 2, 2)
    assert resolve_request_date("", " ", today) == today
    with pytest.raises(ValueError):
        resolve_request_date("2024-02-01", None, today)


def test_settings_are_read_from_json():
    slot = {"feed_group": "eod", "label": "noon", "hour": 12, "minute": 0}
    config = Settings.from_json(
        json.dumps({"fetch_waits": [1], "timetable": {"slots": [slot]}})
    )
    assert (config.fetch_tries, config.timetable.slots, config.timetable.zone) == (
        2,
        (Slot(**slot),),
        "Asia/Kolkata",
    )
    with pytest.raises(TypeError):
        Settings.from_json('{"max_retrys": 1}')
