"""Tests that numeric precision is preserved from response body to table. The payloads are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from feedweir.functions.json import fingerprint
from feedweir.operators import staged_merge
from feedweir.plans import tables
from feedweir.queries import payloads
from feedweir.schemas import DELIVERIES
from tests.model.payloads import comparable, convert, parse
from tests.support import assert_same_rows, evaluate, collect_rows
from tests.worlds import (
    NOW,
    make_company_rows,
    delivery,
    sequence_deliveries,
    make_price_row,
    write_dataset,
)

LONG_DIGITS = "1234567890" * 4 + "1234"


def price_body(*json_fragments: str) -> str:
    """Build a price payload with one row per fragment of raw JSON fields."""
    rows = (
        f'{{{fragment},"month":1,"year":2024,"flag":"A"}}'
        for fragment in json_fragments
    )
    return f'{{"Table":[{",".join(rows)}]}}'


# Each case is (body, expected status or failed step, violated (column, rule) or None).
CASES = [
    (price_body('"fincode":9007199254740993e0'), "SUCCESS", None),
    (
        price_body('"fincode":1,"scripcode":1e400'),
        "constraint",
        ("scripcode", "out_of_range"),
    ),
    (
        price_body('"fincode":1,"scripcode":1e-400'),
        "constraint",
        ("scripcode", "fraction"),
    ),
    (price_body('"fincode":1,"close":1e400'), "constraint", ("close", "out_of_range")),
    (
        price_body('"fincode":1,"scripcode":"1e2147483647"'),
        "constraint",
        ("scripcode", "out_of_range"),
    ),
    (
        price_body('"fincode":1,"volume":"123e2147483645"'),
        "constraint",
        ("volume", "out_of_range"),
    ),
    (price_body(f'"fincode":1,"close":{LONG_DIGITS}5'), "SUCCESS", None),
    (price_body(f'"fincode":1,"close":{LONG_DIGITS}6'), "SUCCESS", None),
    (price_body(f'"fincode":1,"close":{LONG_DIGITS}.60e1'), "SKIPPED_SAME_DATA", None),
    (price_body('"fincode":5') + '],"closed":true} junk', "parse", None),
    (price_body('"fincode":5') + ',"more":{}', "parse", None),
    (price_body('"fincode":5') + "}} junk", "parse", None),
    (price_body('"fincode":5,1e400:1'), "parse", None),
    (price_body('"fincode":05e1'), "parse", None),
]


def write_price_dataset(output_dir, bodies) -> str:
    return write_dataset(
        output_dir,
        feed_deliveries=sequence_deliveries(
            *(delivery("Monthlyprice", body=body) for body in bodies)
        ),
    )


def test_classifies_payloads_with_extreme_numbers_or_trailing_data(spark, tmp_path):
    dataset_dir = write_price_dataset(tmp_path, [body for body, *_ in CASES])
    cases = list(enumerate(CASES, 1))
    outcomes_df = payloads.classify_deliveries(spark, dataset_dir).selectExpr(
        "delivery_id", "coalesce(failed_step, status)"
    )
    assert_same_rows(outcomes_df, [(n, outcome) for n, (_, outcome, _) in cases])
    violations_df = payloads.check_constraints(spark, dataset_dir).select(
        "delivery_id", "column_name", "rule"
    )
    assert_same_rows(
        violations_df, [(n, *violation) for n, (*_, violation) in cases if violation]
    )
    shapes_df = payloads.payload_shapes(spark, dataset_dir).select(
        "delivery_id", "shape"
    )
    assert_same_rows(
        shapes_df,
        [
            (n, "broken" if outcome == "parse" else "rows")
            for n, (_, outcome, _) in cases
        ],
    )
    duplicates_df = (
        payloads.payload_fingerprints(spark, dataset_dir)
        .filter("copies > 1")
        .select("delivery_id", "first_delivery_id")
    )
    assert_same_rows(duplicates_df, [(8, 8), (9, 8)])
    key_df = payloads.coerce_values(spark, dataset_dir).filter(
        "delivery_id = 1 AND column_name = 'fincode'"
    )
    assert collect_rows(key_df.select("int_value")) == [(9007199254740993,)]


def test_explode_payloads_preserves_values(spark, tmp_path):
    json_fragments = [
        f'"a":[1e400,-{LONG_DIGITS},2.50E1]',
        r'"\u0000n1":"\u0000n0.1e401","b":"x\"\u0000n1","c":"1e5,"',
    ]
    body = price_body(*json_fragments)
    exploded_df = payloads.explode_payloads(
        spark, write_price_dataset(tmp_path, [body])
    ).orderBy("row_seq")
    assert [parse(row.row_json) for row in exploded_df.collect()] == parse(body)[
        "Table"
    ]


_NUMBER_STRATEGY = st.from_regex(
    r"-?(0|[19][09]{0,2}(0{36,44}[01])?)(\.(0{35,40})?[05]{1,2})?([eE][+-]?(0?[0-4]|3[6-9]|40|400))?",
    fullmatch=True,
)


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(numbers=st.lists(_NUMBER_STRATEGY, min_size=30))
def test_unquoted_number_conversion_matches_exact_arithmetic(
    spark, tmp_path_factory, numbers
):
    types = {
        "fincode": "bigint",
        "scripcode": "int",
        "close": "double",
        "volume": "decimal(38,10)",
    }
    body = price_body(
        *(",".join(f'"{name}": {number} ' for name in types) for number in numbers)
    )
    cells = payloads.coerce_values(
        spark, write_price_dataset(tmp_path_factory.mktemp("numbers"), [body])
    ).collect()
    for cell in (c for c in cells if c.column_name in types):
        expected, _ = convert(Decimal(numbers[cell.row_seq]), types[cell.column_name])
        actual = (
            cell.int_value if "int" in types[cell.column_name] else cell.number_value
        )
        assert actual == (
            float(expected) if isinstance(expected, Decimal) else expected
        )


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(_NUMBER_STRATEGY, min_size=30))
def test_fingerprint_equality_matches_numeric_equality_at_any_precision(spark, numbers):
    texts = [
        literal
        for number in numbers
        for literal in (number, f"{Decimal(number):f}", f"{Decimal(number):e}")
    ]
    texts += [
        "1e400",
        '"1e400"',
        r'"\u0000n0.1e401"',
        r'"\u0000\u0000n0.1e401"',
        r'"\u0000n0.1e401"',
    ]
    values = [comparable(parse(text)) for text in texts]
    digests = evaluate(spark, texts, fingerprint)
    assert None not in digests
    assert (
        len(set(digests))
        == len(set(values))
        == len(set(zip(digests, values, strict=True)))
    )


@pytest.mark.parametrize("wide_columns", [0, 100])
def test_merge_preserves_negative_zero_in_wide_and_narrow_tables(
    warehouse_of, monkeypatch, wide_columns
):
    monkeypatch.setattr(staged_merge, "WIDE_COLUMNS", wide_columns)
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        monthlyprice=[make_price_row(1, open=-0.0)],
        feed_deliveries=sequence_deliveries(
            delivery("Monthlyprice", make_price_row(1, close="-0.0"))
        ),
    )
    merged_df = tables.ingest_table(
        warehouse, "monthlyprice", warehouse.read(DELIVERIES), NOW
    )
    assert repr(collect_rows(merged_df.select("open", "close"))) == "[(-0.0, -0.0)]"
