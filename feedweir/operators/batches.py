"""Bulk change batches: already typed rows in volumes too large for a JSON payload.

A bulk row has `batch_id`, `row_seq`, `requested_date`, `received_at`, the table's columns including the raw
change flag, and `sent_fields`, which lists the value columns the source supplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
)

from feedweir.functions.sql import quoted
from feedweir.functions.text import clean_flag
from feedweir.operators.joins import (
    fits_broadcast,
    find_hot_groups,
    salted_join,
    with_match_flag,
)
from feedweir.operators.merge import IS_CHANGE, IS_DELETE, IS_UPSERT, key_is_complete
from feedweir.operators.validation import (
    delete_percent,
    is_mass_delete,
    has_high_delete_ratio,
)
from feedweir.registry import FLAG, TableSpec


def describe_batches(bulk_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each batch's row count, timing and `supplied` columns, setting `refused` if any key is incomplete."""
    supplied_flags = (
        (
            lit(True)
            if name in (*spec.key, FLAG)
            else count_if(array_contains("sent_fields", name)) > 0
        )
        for name in spec.column_names
    )
    return bulk_df.groupBy("batch_id").agg(
        count("*").alias("total_rows"),
        F.max("requested_date").alias("requested_date"),
        F.max("received_at").alias("completed_at"),
        expr(f"NOT bool_and({key_is_complete(spec)}) AS refused"),
        array(*supplied_flags).alias("supplied"),
    )


def with_clean_flag(bulk_df: DataFrame) -> DataFrame:
    return bulk_df.withColumn(FLAG, expr(clean_flag(FLAG)))


def as_changes(bulk_df: DataFrame) -> DataFrame:
    """Convert bulk rows to changes by normalizing the flag and using `batch_id` as the `batch` ordering column."""
    return with_clean_flag(bulk_df).withColumnRenamed("batch_id", "batch")


def get_batch_changes(
    bulk_df: DataFrame, batches: DataFrame, batch_bytes: int | None = None
) -> DataFrame:
    """Return the change rows for the described `batches`, each with its batch's `supplied` and `completed_at`."""
    df = bulk_df.drop("sent_fields")
    batch_metadata = batches.select("batch_id", "supplied", "completed_at")
    if fits_broadcast(batch_metadata, most_bytes=batch_bytes):
        return as_changes(df.join(broadcast(batch_metadata), "batch_id"))
    return as_changes(
        salted_join(
            df,
            batch_metadata,
            ["batch_id"],
            "inner",
            find_hot_groups(batches, ["batch_id"], "total_rows"),
        )
    )


def mark_parked(
    df: DataFrame, owner_keys: DataFrame, key_bytes: int | None = None
) -> DataFrame:
    """Add `parked`, true when the row's owner key is null or missing from the same-named column of `owner_keys`."""
    return with_match_flag(df, owner_keys, "parked", table_bytes=key_bytes).withColumn(
        "parked", expr("NOT parked")
    )


def with_route(bulk_df: DataFrame, owner_keys: DataFrame) -> DataFrame:
    """Add each row's `route`: parked, upsert, delete or ignored. Input columns are unchanged."""
    route_expr = f"""CASE WHEN parked THEN 'parked' WHEN {IS_UPSERT} THEN 'upsert' WHEN {IS_DELETE} THEN 'delete'
                     ELSE 'ignored' END"""
    cleaned_df = with_clean_flag(
        mark_parked(bulk_df, owner_keys).withColumn("sent_flag", col(FLAG))
    )
    return cleaned_df.withColumns(
        {"route": expr(route_expr), FLAG: col("sent_flag")}
    ).select(*bulk_df.columns, "route")


def check_mass_deletes(bulk_df: DataFrame) -> DataFrame:
    """Return each batch's delete percentage and its verdict with and without the mass-delete override."""
    batch_counts = bulk_df.groupBy("batch_id").agg(
        count("*").alias("total_rows"), expr(f"count_if({IS_DELETE}) AS delete_rows")
    )
    ratio_columns = ("delete_rows", "total_rows")
    non_blocking_verdict = (
        f"if({has_high_delete_ratio(*ratio_columns)}, 'warning', 'clean')"
    )
    return batch_counts.selectExpr(
        "*",
        f"{delete_percent(*ratio_columns)} AS delete_percent",
        f"if({is_mass_delete(*ratio_columns)}, 'blocked', {non_blocking_verdict}) AS verdict",
        f"{non_blocking_verdict} AS overridden_verdict",
    )


def check_flags_and_keys(bulk_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count invalid flags, null key values and duplicate keys per batch. A batch with only duplicates is `valid`."""
    key_counts = bulk_df.groupBy("batch_id", *spec.key).agg(
        count("*").alias("copies"), expr(f"count_if({IS_CHANGE}) AS good_flags")
    )
    null_count_aliases = {name: quoted(f"null_{name}") for name in spec.key}
    batch_counts = key_counts.groupBy("batch_id").agg(
        F.sum("copies").alias("total_rows"),
        expr("sum(copies - good_flags) AS bad_flags"),
        *(
            expr(f"sum(if({quoted(name)} IS NULL, copies, 0)) AS {alias}")
            for name, alias in null_count_aliases.items()
        ),
        expr(f"count_if(copies > 1 AND {key_is_complete(spec)}) AS repeated_keys"),
    )
    return batch_counts.withColumn(
        "valid", expr(f"bad_flags + {' + '.join(null_count_aliases.values())} = 0")
    )
