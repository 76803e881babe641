"""Tests for change history across bulk batches: edge cases, skewed keys and shuffles. All prices are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from feedweir.operators import history, joins
from feedweir.queries.inputs import read_price_batches
from feedweir.registry import TableSpec
from tests.support import assert_same_rows, get_physical_plan
from tests.worlds import NOW, TODAY, make_company_rows, make_price_row


def batch(batch_id: int, *rows: dict) -> list[dict]:
    metadata = {
        "batch_id": batch_id,
        "requested_date": TODAY,
        "received_at": NOW,
        "sent_fields": ["close"],
    }
    return [metadata | {"row_seq": row_seq} | row for row_seq, row in enumerate(rows)]


def count_key_shuffles(df: DataFrame) -> int:
    return len(
        re.findall(r"Exchange hashpartitioning\([^)]*\bmonth#", get_physical_plan(df))
    )


@pytest.fixture(params=["small", "huge"])
def either_plan(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def test_counts_shuffle_by_key_once(warehouse_of):
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        monthlyprice=[make_price_row(1)],
        price_changes=batch(1, make_price_row(1)),
    )
    assert count_key_shuffles(read_price_batches(warehouse).counts()) == 1


def test_counts_and_history_handle_edge_cases_and_duplicates(warehouse_of, either_plan):
    warehouse = warehouse_of(
        company_master=make_company_rows(1, 2, 3),
        monthlyprice=[
            make_price_row(1, close=1.0, open=5.0),
            make_price_row(2, "D", open=6.0),
            make_price_row(3, None, open=7.0),
        ],
        price_changes=[
            *batch(1, make_price_row(1, close=1.0)) * 30,
            *batch(
                2,
                make_price_row(2),
                make_price_row(3),
                make_price_row(9),
                make_price_row(1, None),
                make_price_row(1, ""),
            ),
            *batch(
                3,
                make_price_row(1, " o", close=2.0),
                *(make_price_row(1, close=float(i)) for i in range(30)),
            ),
            *batch(4, make_price_row(1, "O", close=2.0)),
            *batch(5, make_price_row(1, "D"), make_price_row(None)),
            *batch(
                6, make_price_row(1, "O", close=2.0), make_price_row(1, "D", close=8.0)
            ),
        ],
    )
    changes = read_price_batches(warehouse)
    assert_same_rows(
        changes.counts(),
        [
            (1, False, 30, 0, 0, 0),
            (2, False, 5, 2, 0, 1),
            (3, False, 31, 1, 0, 0),
            (4, False, 1, 0, 0, 0),
            (5, True, 0, 0, 0, 0),
            (6, False, 2, 1, 1, 0),
        ],
    )
    assert_same_rows(
        changes.write_history().select(
            "batch_id", "fincode", "change_type", "open", "close"
        ),
        [
            (2, 2, "update", 6.0, None),
            (2, 3, "update", 7.0, None),
            (3, 1, "update", 5.0, 2.0),
            (6, 1, "update", None, 2.0),
        ],
    )


def test_counts_are_empty_without_changes(warehouse_of):
    assert (
        read_price_batches(warehouse_of(monthlyprice=[make_price_row(1)]))
        .counts()
        .isEmpty()
    )


def march(day: int) -> date:
    return date(2024, 3, day)


def test_stale_overwrites_shuffle_by_key_once(warehouse_of):
    warehouse = warehouse_of(
        company_master=make_company_rows(1), price_changes=batch(1, make_price_row(1))
    )
    assert count_key_shuffles(read_price_batches(warehouse).stale_overwrites()) == 1


def test_hot_key_does_not_cause_shuffle_by_batch(spark, monkeypatch):
    monkeypatch.setattr(joins, "GROUP_ROWS", 100)
    changes_df = spark.range(1_000).selectExpr(
        "id + 1 AS batch",
        "greatest(id, 499) AS item",
        "'A' AS flag",
        "DATE '2024-03-30' - int(id) AS requested_date",
    )
    stale_df = history.stale_overwrites(
        changes_df, TableSpec("Stock", ("item",)), 1_000
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(([^)]*)", get_physical_plan(stale_df)
    )
    assert any("slice" in keys for keys in shuffle_keys) and not any(
        "batch" in keys for keys in shuffle_keys
    )
    assert_same_rows(
        stale_df.select("item", "batch", "days_behind"),
        [(499, i + 1, i) for i in range(1, 500)],
    )


def test_stale_overwrites_handle_edge_cases_and_duplicates(warehouse_of, either_plan):
    def make_change(
        day: int | None, fincode: int | None = 1, flag: str | None = "A"
    ) -> dict:
        return make_price_row(fincode, flag, requested_date=day and march(day))

    warehouse = warehouse_of(
        company_master=make_company_rows(1, 2),
        price_changes=[
            *batch(
                1,
                make_change(10),
                make_change(5),
                make_change(28, flag=None),
                make_change(28, fincode=9),
            ),
            *batch(
                2,
                make_change(7),
                make_change(3),
                make_change(None),
                make_change(1, fincode=9),
            )
            * 20,
            *batch(3, make_change(29), make_change(29, fincode=None)),
            *batch(4, *map(make_change, range(1, 21))),
            *batch(5, make_change(None), make_change(1, fincode=2)),
            *batch(6, make_change(20)),
            *batch(7, *(make_change(day, flag="d ") for day in range(19, 0, -1))),
            *batch(None, make_change(30)),
        ],
    )
    assert_same_rows(
        read_price_batches(warehouse).stale_overwrites(),
        [
            (2, 1, 1, 2024, march(7), march(10), 3),
            (7, 1, 1, 2024, march(19), march(20), 1),
        ],
    )
