"""Tests for validation of individual payloads. The invalid payloads are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from feedweir import Warehouse
from feedweir.operators.screening import screen_deliveries
from feedweir.operators.staging import explode_staged_rows, typed_rows
from feedweir.plans.maintenance import register
from feedweir.plans.verdicts import evaluate_deliveries
from feedweir.presets import COMPANY_FEEDS
from feedweir.registry import ColumnSpec
from feedweir.schemas import DELIVERIES
from tests.support import collect_rows
from tests.worlds import (
    make_body,
    make_company_rows,
    delivery,
    sequence_deliveries,
    write_dataset,
)

MISSING_KEY_ERROR = "Missing primary key column: fincode"
INVALID_FLAG_ERROR = "Invalid FLAG values found. Only A/O/D allowed."


def body_with_deletes(num_deletes: int, num_rows: int) -> str:
    return make_body(
        *(
            {"FINCODE": code, "FLAG": "D" if code < num_deletes else "A"}
            for code in range(num_rows)
        )
    )


def company_body(**fields) -> str:
    return make_body({"FINCODE": 1, "FLAG": "A", **fields})


# Each case holds: the body, the expected status or failed step, and the expected error or warning.
CASES = {
    "cut off": ('{"Table": [{"FINCODE": 1}]', "parse", "The body is not JSON"),
    "no table": ('{"Data": []}', "shape", "Table is not an array of objects"),
    "table in lower case": (
        '{"table": [{"a": 1}]}',
        "shape",
        "Table is not an array of objects",
    ),
    "table is text": (
        '{"Table": "pending"}',
        "shape",
        "Table is not an array of objects",
    ),
    "a number among the rows": (
        '{"Table": [{"a": 1}, 2]}',
        "shape",
        "Table is not an array of objects",
    ),
    "null": ("null", "EMPTY", None),
    "no rows": ('{"Table": []}', "EMPTY", None),
    "no fields": ('{"Table": [{}]}', "EMPTY", None),
    "neither flag nor key": (
        make_body({"COMPNAME": "Ab"}),
        "validation",
        f"Missing FLAG column; {MISSING_KEY_ERROR}",
    ),
    "padded key name": (
        make_body({" FINCODE": 1, "FLAG": "A"}),
        "validation",
        MISSING_KEY_ERROR,
    ),
    "null key": (
        company_body(FINCODE=None),
        "validation",
        "Null values found in primary key column: fincode",
    ),
    "lower-case flag": (company_body(FLAG="a"), "validation", INVALID_FLAG_ERROR),
    "junk key": (
        company_body(FINCODE="abc"),
        "constraint",
        "Constraints violated: fincode null_key",
    ),
    "fraction": (
        company_body(SCRIPCODE=1.5),
        "constraint",
        "Constraints violated: scripcode fraction",
    ),
    "overflow": (
        company_body(SCRIPCODE=2**31),
        "constraint",
        "Constraints violated: scripcode out_of_range",
    ),
    "long text": (
        company_body(COMPNAME="9 letters"),
        "constraint",
        "Constraints violated: compname too_long",
    ),
    "length in code points": (company_body(COMPNAME="😀" * 8), "SUCCESS", None),
    "unknown field": (company_body(EXTRA=[1]), "SUCCESS", None),
    "blank number": (company_body(SCRIPCODE="   "), "SUCCESS", None),
    "exactly 40% deletes": (body_with_deletes(40, 100), "SUCCESS", None),
    "just over 40% of 51": (
        body_with_deletes(21, 51),
        "validation",
        "Mass delete blocked: 21/51 rows (41%)",
    ),
    "all of 50": (
        body_with_deletes(50, 50),
        "SUCCESS",
        "High delete ratio in small batch: 50/50 rows (100%)",
    ),
    "half a percent": (
        body_with_deletes(5, 8),
        "SUCCESS",
        "High delete ratio in small batch: 5/8 rows (62%)",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    deliveries = sequence_deliveries(
        *(delivery("Company_master", body=case[0]) for case in CASES.values())
    )
    warehouse = Warehouse.copy_of(
        spark,
        write_dataset(tmp_path_factory.mktemp("cases"), feed_deliveries=deliveries),
    )
    screened_df = screen_deliveries(warehouse.read(DELIVERIES), warehouse.registry)
    result_df = screened_df.selectExpr(
        "delivery_id",
        "coalesce(failed_step, status)",
        "coalesce(error_message, warning)",
    )
    return dict(
        zip(CASES, (row[1:] for row in sorted(collect_rows(result_df))), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_screening_returns_expected_status_and_message(verdicts, case):
    assert verdicts[case] == CASES[case][1:]


def test_skips_only_duplicates_of_last_successful_payload(warehouse_of):
    valid_a, valid_b = (
        delivery("Company_master", *make_company_rows(code)) for code in (1, 2)
    )
    invalid = delivery("Company_master", {"fincode": 1})
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            valid_a,
            invalid,
            invalid,
            valid_a,
            valid_a | {"feed_name": "COMPANY_MASTER"},
            valid_b,
            valid_a,
        )
    )
    runs_df = evaluate_deliveries(warehouse, warehouse.read(DELIVERIES))
    statuses = [
        status
        for _, status in sorted(collect_rows(runs_df.select("delivery_id", "status")))
    ]
    assert statuses == [
        "SUCCESS",
        "FAILED",
        "FAILED",
        "SKIPPED_SAME_DATA",
        "SUCCESS",
        "SUCCESS",
        "SUCCESS",
    ]


def test_first_column_name_variant_applies_to_all_rows_of_large_payload(warehouse_of):
    base_record = {"Fincode": 1, "Result_Type": "Q", "Flag": "A"}
    records = [
        base_record | {" Debt/Equity Ratio": "1.5"},
        *[base_record | {"debt_equity_ratio": 9}] * 40_000,
    ]
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(delivery("Resultsf_IND_Ex1", *records))
    )
    registry = warehouse.registry
    staged_df = explode_staged_rows(
        screen_deliveries(warehouse.read(DELIVERIES), registry), registry
    )
    typed_df = typed_rows(staged_df, registry.tables["resultsf_ind_ex1"])
    assert dict(collect_rows(typed_df.groupBy("debt_equity_ratio").count())) == {
        1.5: 1,
        None: 40_000,
    }


def test_each_link_table_validates_its_own_second_foreign_key(warehouse_of):
    table_names = (
        "stockexchangemaster",
        "registrarmaster",
        "company_master",
        "registrardata",
        "complistings",
    )
    feeds = [
        replace(
            spec,
            columns=(
                *(ColumnSpec(name, "bigint") for name in spec.key),
                ColumnSpec("flag", "string"),
            ),
        )
        for spec in COMPANY_FEEDS
        if spec.name in table_names
    ]
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        stockexchangemaster=[{"stk_id": 7}],
        feed_deliveries=sequence_deliveries(
            delivery("Registrardata", {"fincode": 1, "registrarno": 8, "flag": "A"}),
            delivery("Registrardata", {"fincode": 1, "registrarno": 7, "flag": "A"}),
            delivery("Registrardata", {"fincode": 2, "registrarno": 7, "flag": "A"}),
            delivery("Complistings", {"fincode": 1, "stk_id": 8, "flag": "A"}),
            delivery("Registrarmaster", {"registrarno": 8, "flag": "D"}),
            delivery("Stockexchangemaster", {"stk_id": 8, "flag": "D"}),
        ),
    )
    register(warehouse, feeds)
    link_df = warehouse.spark.sql(
        "SELECT 1L AS fincode, 8L AS registrarno, 'A' AS flag"
    )
    with warehouse.release() as release:
        release.replace("registrarmaster", link_df.drop("fincode"))
        release.replace("registrardata", link_df)

    runs_df = evaluate_deliveries(warehouse, warehouse.read(DELIVERIES))
    failed_steps = [
        step
        for _, step in sorted(
            collect_rows(runs_df.select("delivery_id", "failed_step"))
        )
    ]
    assert failed_steps == [None, "reference", None, "reference", "reference", None]
