"""Skew-safe window functions that avoid processing a large group, or the whole table, in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from feedweir.functions.binding import complex_lit
from feedweir.functions.sql import Sql, quoted
from feedweir.operators import joins
from feedweir.sources.scratch import pin

MAX_SLICES = 50_000

# Number of low bits that monotonically_increasing_id() uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33
_OVER_PRECEDING_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


@dataclass(frozen=True)
class WindowScan:
    """A window function over `value` that can be evaluated one slice at a time.

    The SQL templates define the window expression (`from_neighbours`), the per-slice aggregate (`of_slice`),
    and how to merge the within-slice result `near` with the cross-slice result `far` (`combined`).
    """

    value: Sql
    from_neighbours: str
    of_slice: str
    combined: str


def last_before(value: Sql) -> WindowScan:
    """Build a scan for the last non-null value in the preceding rows."""
    slice_agg = "max_by({value}, if({value} IS NULL, NULL, {order}))"
    return WindowScan(
        value,
        "last({value}, true) " + _OVER_PRECEDING_ROWS,
        slice_agg,
        "coalesce({near}, {far})",
    )


def sum_before(value: Sql) -> WindowScan:
    """Build a scan for the sum of the preceding rows, which is 0 for the first row."""
    return WindowScan(
        value,
        "coalesce(sum({value}) " + _OVER_PRECEDING_ROWS + ", 0)",
        "sum({value})",
        "{near} + coalesce({far}, 0)",
    )


def max_before(value: Sql) -> WindowScan:
    """Build a scan for the maximum value in the preceding rows."""
    return WindowScan(
        value,
        "max({value}) " + _OVER_PRECEDING_ROWS,
        "max({value})",
        "greatest({near}, {far})",
    )


def next_value(value: Sql) -> WindowScan:
    """Build a scan for the next row's value, which must be non-null. The last row gets null."""
    return WindowScan(
        value,
        "lead({value}) OVER ({window})",
        "min_by({value}, {order})",
        "coalesce({near}, {far})",
    )


class OrderedGroups:
    """Window functions over groups of any size.

    `split` range-partitions each hot group into consecutive slices. `scan` then evaluates windows per slice and
    combines them with one-row aggregates of the other slices. Keys must not be null; `order` lists ascending
    sort columns (nulls first) that must uniquely order the rows of a group.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], slice_column: str = "slice"
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.slice_column = slice_column

    def split(
        self,
        df: DataFrame,
        max_group_size: int | None = None,
        *,
        searched: DataFrame | None = None,
        searched_rows: int | None = None,
        thin: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add the slice column if any group is hot. A small upper bound `max_group_size` skips skew detection.

        If only a subset of rows can cause skew, pass it as `searched`. Given `searched_rows`, an upper bound on
        its size, detection counts key buckets instead of keys. `thin` is applied to hot groups before slicing;
        it must leave few ties in `order`, because range partitioning cannot separate tied rows.
        If no group is still hot after `thin`, the slice column is omitted.
        """
        if any(
            bound is not None and bound <= joins.GROUP_ROWS
            for bound in (max_group_size, searched_rows)
        ):
            return df
        group_keys = (
            self.keys
            if searched_rows is None
            else [joins.key_bucket(self.keys, searched_rows)]
        )
        hot_groups_df = joins.find_hot_groups(
            df if searched is None else searched, group_keys
        )
        hot_row_count = hot_groups_df.agg(F.sum("group_rows")).first()[0]
        if not hot_row_count:
            return df
        sized_df = joins.with_group_rows(df, group_keys, hot_groups_df)
        num_slices = min(math.ceil(hot_row_count / joins.GROUP_ROWS), MAX_SLICES)
        skewed_df = sized_df.filter("group_rows IS NOT NULL")
        partitioned_df = (thin(skewed_df) if thin else skewed_df).repartitionByRange(
            num_slices, *self.keys, *self.order
        )
        # Range boundaries vary between evaluations, so checkpoint to keep slice assignments stable.
        sliced_df = pin(
            partitioned_df.withColumn(self.slice_column, spark_partition_id())
        )
        unsliced_df = sized_df.filter("group_rows IS NULL").withColumn(
            self.slice_column, lit(-1)
        )
        combined_df = sliced_df.unionByName(unsliced_df).drop("group_rows")
        if (
            thin
            and joins.estimate_max_group_size(sliced_df, self.keys, hot_row_count)
            <= joins.GROUP_ROWS
        ):
            return combined_df.drop(self.slice_column)
        return combined_df

    def window_keys(self, df: DataFrame) -> list[str]:
        """Return the partition keys `scan` uses for `split` output. Data already partitioned by them is not reshuffled."""
        return (
            [*self.keys, self.slice_column]
            if self.slice_column in df.columns
            else self.keys
        )

    def scan(self, df: DataFrame, /, **scans: WindowScan) -> DataFrame:
        """Add one column per scan to the output of `split`, which may have been filtered in between."""
        if self.slice_column not in df.columns:
            return df.selectExpr("*", *_window_exprs(scans, self.keys, self.order))

        slice_keys = [*self.keys, self.slice_column]
        sort_key = f"struct({', '.join(map(quoted, self.order))})"
        cross_slice_cols = {name: quoted(f"far_{name}") for name in scans}
        cross_slice_window = _window_spec_sql(self.keys, [self.slice_column])
        agg_exprs = []
        cross_slice_exprs = []
        combined_exprs = []
        for name, scan in scans.items():
            agg_exprs.append(
                f"{scan.of_slice.format(value=f'({scan.value})', order=sort_key)} AS {cross_slice_cols[name]}"
            )
            cross_slice_exprs.append(
                f"{scan.from_neighbours.format(value=cross_slice_cols[name], window=cross_slice_window)} AS {cross_slice_cols[name]}"
            )
            combined_exprs.append(
                f"{scan.combined.format(near=quoted(name), far=cross_slice_cols[name])} AS {quoted(name)}"
            )

        slice_aggs_df = (
            df.filter(col(self.slice_column) >= 0)
            .groupBy(*slice_keys)
            .agg(*map(expr, agg_exprs))
        )
        cross_slice_df = slice_aggs_df.selectExpr(
            *map(quoted, slice_keys), *cross_slice_exprs
        )
        within_slice_df = df.selectExpr(
            "*", *_window_exprs(scans, slice_keys, self.order)
        )
        joined_df = within_slice_df.join(cross_slice_df, slice_keys, "left")
        return joined_df.selectExpr(*map(quoted, df.columns), *combined_exprs)

    def split_and_scan(self, df: DataFrame, /, **scans: WindowScan) -> DataFrame:
        return self.scan(self.split(df), **scans).drop(self.slice_column)


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> Sql:
    return f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(map(quoted, order))}"


def _window_exprs(
    scans: dict[str, WindowScan], keys: Sequence[str], order: Sequence[str]
) -> list[Sql]:
    window_spec = _window_spec_sql(keys, order)
    return [
        f"{scan.from_neighbours.format(value=f'({scan.value})', window=window_spec)} AS {quoted(name)}"
        for name, scan in scans.items()
    ]


def with_row_number(
    df: DataFrame,
    output_col: str,
    *order: Column | str,
    after: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Add a global row number by `order`, starting at `after` + 1, without moving large inputs to one partition.

    Rows are sorted across partitions and checkpointed. Only partition sizes are collected, to compute each
    partition's starting number. If the row count bound `at_most` is small enough, a single window is used instead.
    """
    if at_most is not None and at_most <= joins.GROUP_ROWS:
        return df.withColumn(
            output_col, row_number().over(Window.orderBy(*order)) + expr(f"{after}L")
        )
    sorted_df = pin(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = expr(
        f"CAST(shiftright({quoted(output_col)}, {_ROW_OFFSET_BITS}) AS int)"
    )
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = [after + 1]
    for index in range(max(partition_sizes, default=0)):
        partition_starts.append(partition_starts[-1] + partition_sizes.get(index, 0))
    row_offset = expr(f"{quoted(output_col)} & {2**_ROW_OFFSET_BITS - 1}")
    return sorted_df.withColumn(
        output_col,
        get(complex_lit(partition_starts, "array<bigint>"), partition_id) + row_offset,
    )
