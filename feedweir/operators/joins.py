"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from feedweir.functions.sql import Sql, quoted
from feedweir.sources.files import total_bytes
from feedweir.sources.scratch import pin

# A join side is broadcast only if it is known to fit within this size.
BROADCAST_BYTES = 64 * 2**20

# A group is hot (skewed) above this many rows. Only the largest MAX_HOT_GROUPS are split, so any
# remaining hot group holds at most 1/MAX_HOT_GROUPS of the rows.
GROUP_ROWS = 100_000
MAX_HOT_GROUPS = 10_000
MAX_SALTS = 2_000

# Hash buckets per GROUP_ROWS rows, which keeps buckets of non-skewed keys below the hot threshold.
BUCKETS_PER_GROUP = 10

# Parquet files can only be split between row groups, which are at most this size.
TASK_BYTES = 128 * 2**20

_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before JSON processing, unless the input files already yield a task per core."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if not rows.isStreaming:
        files = rows.inputFiles()
        if (
            len(files) >= parallelism
            or total_bytes(spark, files) >= parallelism * TASK_BYTES
        ):
            return rows
    return rows.repartition(parallelism)


def repartition_for_write(rows: DataFrame, partition_expr: Sql) -> DataFrame:
    """Rebalance rows by output partition so that each task does not write a file to every partition directory.

    Adaptive query execution splits large partitions into reasonably sized tasks.
    """
    return (
        rows.withColumn("part", expr(partition_expr))
        .hint("rebalance", "part")
        .drop("part")
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: Sequence[Column | str],
) -> DataFrame:
    non_key_columns = ", ".join(
        quoted(name) for name in rows.columns if name not in keys
    )
    selected_row = agg_func(expr(f"struct({non_key_columns})"), struct(*order))
    return (
        rows.groupBy(*keys).agg(selected_row.alias("chosen")).select(*keys, "chosen.*")
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the last row by `order` for each key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, keys, max_by, order)


def get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row by `order` for each key."""
    return _deduplicate_by_key(rows, keys, min_by, order)


def _value_size_expr(value: Sql, data_type: DataType) -> Sql:
    """Build an expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _value_size_expr("element", data_type.elementType)
        return f"24 + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size_expr(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    return "8"


def total_size_expr(rows: DataFrame) -> Sql:
    """Build the aggregate used by `estimate_size_bytes`, so it can be computed alongside other aggregates."""
    row_bytes = " + ".join(
        [
            "8",
            *(
                _value_size_expr(quoted(field.name), field.dataType)
                for field in rows.schema
            ),
        ]
    )
    return f"coalesce(sum({row_bytes}), 0)"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the total in-memory size of `rows` in bytes."""
    return rows.selectExpr(total_size_expr(rows)).first()[0]


def fits_broadcast(
    rows: DataFrame, at_most: int | None = None, most_bytes: int | None = None
) -> bool:
    """Return whether `rows` is small enough to broadcast.

    The data is scanned unless the caller gives an upper bound on its size (`most_bytes`) or row count (`at_most`).
    `at_most` assumes 64 bytes per variable-length value, so use it only for short values such as registry names.
    """
    if most_bytes is None and at_most is not None:
        widths = (
            64 if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES) else 8
            for field in rows.schema
        )
        most_bytes = at_most * (8 + sum(widths))
    return (
        estimate_size_bytes(rows) if most_bytes is None else most_bytes
    ) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if `rows` fits. Use when the join key is unique on both sides, so there is no skew."""
    return broadcast(rows) if fits_broadcast(rows, at_most) else rows


def estimate_max_group_size(rows: DataFrame, keys: Sequence[str], at_most: int) -> int:
    """Return an upper bound on the rows per key. Rows are counted only if `at_most` exceeds the hot threshold."""
    if at_most <= GROUP_ROWS:
        return at_most
    return rows.groupBy(xxhash64(*keys)).count().agg(F.max("count")).first()[0] or 0


def key_bucket(keys: Sequence[str], row_count: int) -> Column:
    """Hash `keys` into buckets for `find_hot_groups` over `row_count` rows. A hot key makes its whole bucket hot.

    Tasks then shuffle one count per bucket instead of one per key, which can be nearly one per row.
    """
    return pmod(xxhash64(*keys), lit(1 + BUCKETS_PER_GROUP * row_count // GROUP_ROWS))


def find_hot_groups(
    rows: DataFrame, keys: Sequence[Column | str], weight: Sql = "1"
) -> DataFrame:
    """Return `group_hash` and `group_rows` for groups too large for one task, as a bounded, materialized DataFrame.

    For pre-aggregated input, `weight` is the number of rows that each row represents.
    """
    group_sizes = rows.groupBy(xxhash64(*keys).alias("group_hash")).agg(
        expr(f"sum({weight}) AS group_rows")
    )
    return pin(
        group_sizes.filter(f"group_rows > {GROUP_ROWS}")
        .orderBy(desc("group_rows"))
        .limit(MAX_HOT_GROUPS)
    )


def with_group_rows(
    rows: DataFrame, keys: Sequence[Column | str], hot: DataFrame
) -> DataFrame:
    """Add `group_rows` from the result of `find_hot_groups`; it is null for rows outside the hot groups."""
    return rows.join(broadcast(hot), xxhash64(*keys) == col("group_hash"), "left").drop(
        "group_hash"
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a lookup `table` with one or a few rows per key.

    `how` is inner, left, left_semi or left_anti. The table is broadcast if it passes `fits_broadcast`, for which
    `table_rows` or `table_bytes` may give an upper bound. Otherwise hot keys in `rows` are found for a `salted_join`.
    """
    if fits_broadcast(table, table_rows, table_bytes):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, find_hot_groups(rows, keys))


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, hot: DataFrame
) -> DataFrame:
    """Join with the `hot` keys salted across tasks, replicating `table` rows for those keys only."""
    num_salts = expr(
        f"CAST(least(coalesce(ceil(group_rows / {GROUP_ROWS}), 1), {MAX_SALTS}) AS int)"
    )
    # ID columns spread rows within a partition, and the partition ID spreads exact duplicates from different
    # partitions. Unlike a random salt, both are stable across task retries.
    id_columns = [
        quoted(name) for name, data_type in rows.dtypes if data_type == "bigint"
    ]
    salt = pmod(xxhash64(spark_partition_id(), *id_columns), num_salts).cast("int")
    salted = with_group_rows(rows, keys, hot).withColumn("salt", salt)
    nullable_schema = rows.schema.toNullable()
    cast_table = table.withColumns(
        {key: col(key).cast(nullable_schema[key].dataType) for key in keys}
    )
    replicated = with_group_rows(cast_table, keys, hot).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("group_rows")
        .join(replicated.drop("group_rows"), [*keys, "salt"], how)
        .drop("salt")
    )


def with_match_flag(
    rows: DataFrame,
    table_keys: DataFrame,
    name: str,
    table_rows: int | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Add a boolean column `name` that is true if the row's key is in `table_keys` (distinct keys only)."""
    joined = lookup(
        rows,
        table_keys.withColumn(name, lit(True)),
        table_keys.columns,
        "left",
        table_rows,
        table_bytes,
    )
    return joined.withColumn(name, isnotnull(name))


def upsert(
    table: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    insert_only_columns: Sequence[str] = (),
    protected: Column | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Upsert `updates` into `table`. Keys must be unique in both.

    Only the columns in `updates` are written, including null values; `insert_only_columns` are written only
    to new rows. Rows of `table` that match `protected` are left unchanged. `marker` names an optional boolean
    column to add that is true for the rows written.
    """
    target = table.withColumn(
        "locked", lit(False) if protected is None else protected.eqNullSafe(True)
    ).alias("old")
    source = updates.withColumn("present", lit(True)).alias("new")
    should_write = "new.present IS NOT NULL AND old.locked IS NOT TRUE"

    def value_expr(name: str) -> Sql:
        column = quoted(name)
        if name in keys:
            return column
        if name not in updates.columns:
            return f"old.{column}"
        condition = (
            "old.locked IS NULL" if name in insert_only_columns else should_write
        )
        return f"if({condition}, new.{column}, old.{column}) AS {column}"

    marker_exprs = [f"{should_write} AS {quoted(marker)}"] if marker else []
    return target.join(source, list(keys), "full").selectExpr(
        *map(value_expr, table.columns), *marker_exprs
    )
