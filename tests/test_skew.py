"""Tests for data skew: split and salted plans match the standard plans' results and distribute hot-key rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from feedweir.operators import joins
from feedweir.operators.merge import SplitTable
from feedweir.operators.ordered import (
    OrderedGroups,
    max_before,
    last_before,
    next_value,
    with_row_number,
    sum_before,
)
from feedweir.registry import TableSpec
from tests.support import assert_same_rows, get_physical_plan, collect_rows

NUM_ROWS = 3_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 holds half of the rows and the value column has long runs of nulls."""
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id",
        "if(id & 1 = 0, 0, id DIV 6) AS key",
        "hash(id) AS time",
        "if(hash(id, 1) > 2100000000, id, NULL) AS value",
    )


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(joins, "GROUP_ROWS", 100)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


def test_scans_over_sliced_groups_match_sequential_scan(skewed, small_groups):
    groups = OrderedGroups(["key"], ["time", "id"])
    sliced_df = groups.split(skewed)
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 200
    )

    scans = {
        "last": last_before("value"),
        "total": sum_before("value"),
        "highest": max_before("value"),
        "next": next_value("id"),
    }
    rows_by_key, expected = {}, []
    for row in sorted(skewed.collect(), key=lambda row: (row.time, row.id)):
        rows_by_key.setdefault(row.key, []).append(row)
    for rows in rows_by_key.values():
        seen = []
        for row, next_row in zip(rows, [*rows[1:], None], strict=True):
            last_value = seen[-1] if seen else None
            expected.append(
                (
                    row.id,
                    last_value,
                    sum(seen),
                    max(seen, default=None),
                    next_row and next_row.id,
                )
            )
            seen += [] if row.value is None else [row.value]
    assert_same_rows(groups.scan(sliced_df, **scans).select("id", *scans), expected)


def test_normal_sized_groups_are_not_split(skewed):
    assert OrderedGroups(["key"], ["id"]).split(skewed) is skewed


def test_bucketed_skew_detection_splits_hot_group_with_few_false_positives(
    skewed, small_groups
):
    sliced_df = OrderedGroups(["key"], ["id"]).split(skewed, searched_rows=NUM_ROWS)
    assert_same_rows(sliced_df.drop("slice"), skewed)
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 200
    )
    assert sliced_df.filter("key <> 0 AND slice >= 0").count() < 50


def test_group_skewed_only_by_ties_is_deduplicated_without_slicing(
    skewed, small_groups
):
    df = skewed.selectExpr("key", "id DIV 2000 AS day")
    sliced_df = OrderedGroups(["key"], ["day"]).split(
        df, thin=lambda hot_df: hot_df.distinct()
    )
    assert sliced_df.columns == df.columns
    assert_same_rows(sliced_df, [(0, 0), (0, 1), *collect_rows(df.filter("key <> 0"))])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, small_groups, how):
    df = skewed.withColumn("key", expr("if(id < 500, NULL, key)"))
    lookup_df = spark.range(0, 500, 2).selectExpr(
        "CAST(id AS int) AS key", "id * 2 AS found"
    )
    assert_same_rows(
        joins.lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("partitions", "others"), [(24, []), (1, ["id"])])
def test_salted_lookup_distributes_duplicate_rows_and_single_partition_input(
    spark, small_groups, unadapted, partitions, others
):
    hot_df = spark.range(NUM_ROWS, numPartitions=partitions).selectExpr(
        f"id DIV {NUM_ROWS} AS key", *others
    )
    joined_df = joins.lookup(hot_df, spark.range(9).toDF("key"), ["key"], "inner")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 3


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, unadapted):
    lookup_df = spark.range(9).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup(skewed, lookup_df, ["key"], "inner")
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup(skewed, lookup_df, ["key"], "inner", table_rows=10**9)
    )
    oversized_df = lookup_df.selectExpr(
        "key", "array_repeat(struct(repeat(string(key), 10000) AS text), 1000) AS notes"
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup(skewed, oversized_df, ["key"], "inner")
    )


def test_small_change_set_does_not_shuffle_untouched_rows(spark, skewed, unadapted):
    split = SplitTable(
        skewed, spark.range(5), TableSpec("Skewed", ("id",)), change_rows=5
    )
    untouched_df = split.rejoin(split.touched.limit(0))
    assert (split.touched.count(), untouched_df.count()) == (5, NUM_ROWS - 5)
    assert "Exchange hashpartitioning" not in get_physical_plan(untouched_df)


@pytest.mark.parametrize("at_most", [None, NUM_ROWS])
def test_row_numbers_follow_sort_order_from_offset(skewed, unadapted, at_most):
    sorted_ids = [
        row.id for row in sorted(skewed.collect(), key=lambda row: (-row.key, row.id))
    ]
    result_df = with_row_number(
        skewed, "number", desc("key"), "id", after=2**40, at_most=at_most
    )
    assert sorted(collect_rows(result_df.select("number", "id"))) == list(
        enumerate(sorted_ids, 2**40 + 1)
    )
    assert with_row_number(
        skewed.filter("id < 0"), "number", "id", at_most=at_most
    ).isEmpty()
