"""Archive every changed payload in raw form for a retention period, so that bad loads can be debugged."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from feedweir.functions import status
from feedweir.functions.dates import timestamp_ntz_lit, collect_requested_dates
from feedweir.operators.alerts import CLEANUP_FAILURE
from feedweir.operators.joins import broadcast_if_small
from feedweir.operators.ledger import exclude_recorded_deliveries
from feedweir.operators.ordered import with_row_number
from feedweir.plans.monitoring import raise_job_alert
from feedweir.plans.verdicts import evaluate_deliveries
from feedweir.schemas import ARCHIVE, DELIVERIES
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.warehouse import Release, Warehouse, partitions_for

log = logging.getLogger(__name__)

_RECEIVED_DATE = "CAST(received_at AS date)"


def archive_changed(
    warehouse: Warehouse, deliveries: DataFrame, runs: DataFrame, settings: Settings
) -> None:
    """Archive the payloads that `runs` identifies as non-duplicate JSON, whether or not they passed validation.

    The archive is committed separately, so the payloads can be inspected even if the load later fails.
    Deliveries that are already archived are skipped.
    """
    if not settings.archive:
        return
    changed_runs = runs.filter(
        f"payload_hash IS NOT NULL AND status <> '{status.SKIPPED_SAME_DATA}'"
    )
    run_count, days = runs.selectExpr(
        "count(*)", f"collect_set({_RECEIVED_DATE})"
    ).first()
    partition_filter = partitions_for(days)
    archived = warehouse.read(
        ARCHIVE,
        partitions=lambda partition: partition_filter(partition)
        or not _is_date_partition(partition),
    )
    changed_runs = exclude_recorded_deliveries(
        changed_runs, archived.filter("delivery_id IS NOT NULL")
    ).select("delivery_id")
    payload_ids = with_row_number(
        changed_runs,
        "payload_id",
        "delivery_id",
        after=warehouse.last_id(ARCHIVE),
        at_most=run_count,
    )
    payloads = deliveries.join(
        broadcast_if_small(payload_ids, run_count), "delivery_id"
    ).withColumnRenamed("body", "payload")
    with warehouse.release() as release:
        release.append(ARCHIVE, _with_received_date(payloads))


def archive_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Archive the changed payloads in `deliveries` without loading them."""
    if settings.archive:
        archive_changed(
            warehouse,
            deliveries,
            evaluate_deliveries(warehouse, deliveries, settings),
            settings,
        )


def purge_archive(
    warehouse: Warehouse, now: datetime, settings: Settings = DEFAULTS
) -> int:
    """Delete archived payloads older than the retention period as of `now`, and return the number deleted.

    Also clears the bodies of expired deliveries, both fetched and ingested from files. Partitions entirely within
    the retention period are not rewritten. Failures raise an alert instead of an exception so they never stop a load.
    """
    if not settings.cleanup:
        return 0
    cutoff = now - timedelta(days=settings.retention_days)

    def may_contain_expired(partition: str) -> bool:
        return _is_date_partition(partition) and partition <= cutoff.date().isoformat()

    try:
        candidates = warehouse.read(ARCHIVE, partitions=may_contain_expired)
        is_expired = (col("received_at") < timestamp_ntz_lit(cutoff)).eqNullSafe(True)
        purged_count = candidates.filter(is_expired).count()
        with warehouse.release() as release:
            if purged_count:
                release.replace(
                    ARCHIVE,
                    _with_received_date(candidates.filter(~is_expired)),
                    may_contain_expired,
                )
            if warehouse.was_written(DELIVERIES):
                _purge_expired_bodies(
                    warehouse, release, is_expired & isnotnull("body")
                )
    except Exception as error:
        log.exception("The archive cleanup failed")
        raise_job_alert(warehouse, CLEANUP_FAILURE, str(error), now, settings)
        return 0
    return purged_count


def _purge_expired_bodies(
    warehouse: Warehouse, release: Release, is_expired: Column
) -> None:
    """Clear expired responses but keep their rows, so a delivery that was never loaded still gets an outcome."""
    if days := collect_requested_dates(warehouse.read(DELIVERIES).filter(is_expired)):
        replacement_values = {
            "body": None,
            "http_status": None,
            "error": "the reply has been purged",
        }
        updated_columns = {
            name: when(is_expired, value).otherwise(col(name))
            for name, value in replacement_values.items()
        }
        partitions = partitions_for(days)
        release.replace(
            DELIVERIES,
            warehouse.read(DELIVERIES, partitions=partitions).withColumns(
                updated_columns
            ),
            partitions,
        )


def _is_date_partition(partition: str) -> bool:
    """Return whether the partition value is a date. False for the partition of payloads with a null timestamp."""
    return partition[:1].isdigit()


def _with_received_date(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("received_date", expr(_RECEIVED_DATE))
