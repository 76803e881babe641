"""Tests for the stored table audit. The invalid rows are synthetic."""

from __future__ import annotations

from feedweir.queries.runs import audit_stored_tables, table_row_counts
from tests.support import assert_same_rows, collect_rows
from tests.worlds import make_company_rows, make_price_row, write_dataset


def test_audit_counts_all_constraint_violations(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        company_master=[
            *make_company_rows(1, 1, None),
            {"fincode": 2, "compname": "😀" * 8, "flag": "AO"},
        ],
        complistings=[{"fincode": 1, "stk_id": 7}],
        monthlyprice=[
            make_price_row(1),
            make_price_row(9),
            make_price_row(9, month=2),
            make_price_row(None),
            *[make_price_row(2, month=None)] * 3,
        ],
    )
    audit_df = audit_stored_tables(spark, dataset_dir)
    assert_same_rows(
        audit_df.filter("bad_rows > 0"),
        [
            ("company_master", "null_key", "fincode", 4, 1),
            ("company_master", "too_long", "flag", 4, 1),
            ("company_master", "repeated_key", "fincode", 4, 2),
            ("complistings", "unknown_parent", "stk_id", 1, 1),
            ("monthlyprice", "null_key", "fincode", 7, 1),
            ("monthlyprice", "null_key", "month", 7, 3),
            ("monthlyprice", "repeated_key", "fincode,month,year", 7, 3),
            ("monthlyprice", "unknown_parent", "fincode", 7, 2),
        ],
    )


def test_audit_checks_cover_all_rows(spark, data_dir):
    checked_counts = set(
        collect_rows(
            audit_stored_tables(spark, data_dir).select("table_name", "checked_rows")
        )
    )
    assert len(checked_counts) == 6 and checked_counts < set(
        collect_rows(table_row_counts(spark, data_dir))
    )
