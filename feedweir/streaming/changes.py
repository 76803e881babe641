"""Streaming jobs over bulk change rows. They accept arbitrarily late data and are unaffected by duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr
from pyspark.sql.streaming import StreamingQuery

from feedweir.operators.batches import with_clean_flag
from feedweir.operators.joins import lookup, upsert
from feedweir.operators.merge import (
    IS_DELETE,
    IS_UPSERT,
    SplitTable,
    get_latest_changes,
)
from feedweir.operators.validation import is_mass_delete
from feedweir.registry import FLAG, TableSpec
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Release, partitions_for
from feedweir.streaming.runner import StreamJob

_HOUR_START = "timestampadd(HOUR, hour(received_at), CAST(CAST(received_at AS date) AS timestamp_ntz))"
_COUNT_CONDITIONS = {
    "total_rows": "true",
    "upsert_rows": IS_UPSERT,
    "delete_rows": IS_DELETE,
}
_DAY_EXPR = "CAST(hour_start AS date)"
_BITMAP_WORD_KEY = ["hour_start", "batch_id", "word"]


def upsert_latest_changes(
    job: StreamJob, bulk_df: DataFrame, spec: TableSpec
) -> StreamingQuery:
    """Upsert the latest change per key, including deletes, into the job's output table."""
    changes_df = with_clean_flag(bulk_df).select(
        *spec.column_names, "batch_id", "row_seq"
    )

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        latest_df = get_latest_changes(batch_df, spec, "batch_id")
        if not job.warehouse.exists(job.name):
            release.replace_keyed(spec, latest_df, name=job.name)
            return
        latest_df = pin(latest_df)

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            split = SplitTable(existing_df, latest_df, spec, latest_df.count())
            return split.rejoin(
                get_latest_changes(
                    split.touched.unionByName(latest_df), spec, "batch_id"
                )
            )

        job.update(release, job.name, spec, latest_df, merge_latest)

    return job.start(changes_df, write_batch, reads_once=True)


def monitor_deletes(job: StreamJob, bulk_df: DataFrame) -> StreamingQuery:
    """Maintain hourly row, upsert and delete counts, with a mass-delete alarm, in the job's output table.

    Duplicates can arrive at any time, so the deduplication state never expires. It is stored as a bitmap table
    with one bit per row: each word covers 64 consecutive rows of a batch. Only the hours affected by a
    micro-batch are read and recounted.
    """
    row_bits_df = with_clean_flag(bulk_df).selectExpr(
        f"{_HOUR_START} AS hour_start",
        "batch_id",
        "shiftright(row_seq, 6) AS word",
        "shiftleft(1L, CAST(row_seq & 63 AS int)) AS bit",
        FLAG,
    )
    bitmap_aggs = [
        expr(f"bit_or(if({condition}, bit, 0L)) AS {name}")
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    seen_table = f"{job.name}_seen"

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        bitmap_df = release.append(
            seen_table, batch_df.groupBy(*_BITMAP_WORD_KEY).agg(*bitmap_aggs), _DAY_EXPR
        )
        hourly_df = _aggregate_hourly_counts(bitmap_df)
        if job.warehouse.exists(job.name):
            (days,) = bitmap_df.selectExpr(f"collect_set({_DAY_EXPR})").first()
            existing_df = job.warehouse.read(
                seen_table, partitions=partitions_for(days)
            )
            affected_df = lookup(
                existing_df,
                bitmap_df.select("hour_start").distinct(),
                ["hour_start"],
                "left_semi",
            )
            hourly_df = upsert(
                job.result(),
                _aggregate_hourly_counts(bitmap_df.unionByName(affected_df)),
                ["hour_start"],
            )
        release.replace(job.name, hourly_df)

    return job.start(row_bits_df, write_batch, reads_once=True)


def _aggregate_hourly_counts(bitmap_df: DataFrame) -> DataFrame:
    merged_df = bitmap_df.groupBy(*_BITMAP_WORD_KEY).agg(
        *(bit_or(name).alias(name) for name in _COUNT_CONDITIONS)
    )
    hourly_df = merged_df.groupBy("hour_start").agg(
        *(F.sum(bit_count(name)).alias(name) for name in _COUNT_CONDITIONS)
    )
    return hourly_df.withColumn(
        "alarm", expr(is_mass_delete("delete_rows", "total_rows"))
    )
