"""Ingest deliveries into the warehouse, either by fetching from the source or by reading a landing folder.

Responses are stored before they are loaded, so rerunning a load never refetches them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from feedweir.functions.dates import date_array, timestamp_ntz_lit
from feedweir.functions.status import is_done
from feedweir.operators import ledger
from feedweir.operators.ordered import with_row_number
from feedweir.operators.payloads import matches_tables, with_shape
from feedweir.schemas import DELIVERIES, LEDGER, SCOPE_COLUMNS
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.fetch import Source, fetch
from feedweir.sources.landing import find_feed_files, read_file_bodies
from feedweir.sources.warehouse import Warehouse, partitions_for

MANUAL_CONTEXT = "manual"


def build_due_requests(
    warehouse: Warehouse,
    days: Sequence[date],
    *,
    feeds: Collection[str] | None = None,
    context: str = MANUAL_CONTEXT,
    window: str = ledger.DAILY_WINDOW,
    force: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one request per day and feed whose scope is incomplete or forced. `feeds` defaults to all feeds."""
    expected_feeds = ledger.get_expected_feeds(warehouse.spark, warehouse.registry)
    if feeds is not None:
        expected_feeds = expected_feeds.filter(
            matches_tables(*warehouse.registry.named(feeds))
        )
    requests = expected_feeds.select(
        "feed_name",
        explode(date_array(days)).alias("requested_date"),
        lit(context).alias("execution_context"),
        lit(window).alias("execution_window"),
        lit(force).alias("forced"),
    )
    if not settings.skip_done_scopes:
        return requests
    runs = warehouse.read(LEDGER, partitions=partitions_for(days)).filter(
        col("requested_date").isin(list(days))
    )
    return (
        ledger.with_run_eligibility(requests, runs)
        .filter("proceed")
        .select(*requests.columns)
    )


def build_retry_requests(warehouse: Warehouse) -> DataFrame:
    """Build a retry request for each scope of a registered table whose run is unfinished or failed."""
    runs = ledger.deduplicate_by_scope(
        warehouse.read(LEDGER).filter(matches_tables(*warehouse.registry.tables))
    )
    return runs.filter(~is_done()).select(*SCOPE_COLUMNS, lit(False).alias("forced"))


def fetch_deliveries(
    warehouse: Warehouse,
    requests: DataFrame,
    source: Source,
    now: datetime,
    *,
    connections: int = 8,
    pause: Callable[[int], None] | None = time.sleep,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send `requests` to `source`, at most `connections` at a time, and store the responses as deliveries."""
    responses = fetch(
        _with_delivery_ids(warehouse, requests).repartition(connections),
        source,
        settings.fetch_waits,
        pause,
    )
    return _append_deliveries(warehouse, responses, now)


def ingest_landing_files(
    warehouse: Warehouse, folder: str, day: date, now: datetime
) -> DataFrame:
    """Store the payload files in a day's landing folder as deliveries."""
    files = find_feed_files(warehouse.spark, folder, warehouse.registry).filter(
        "file_name IS NOT NULL"
    )
    requests = _with_delivery_ids(
        warehouse, files.withColumn("requested_date", lit(day))
    )
    responses = read_file_bodies(
        requests.repartition(warehouse.spark.sparkContext.defaultParallelism), folder
    )
    return _append_deliveries(
        warehouse,
        responses.selectExpr(
            "*", "false AS forced", "CAST(array() AS array<int>) AS faults"
        ),
        now,
    )


def build_landing_report(warehouse: Warehouse, folder: str) -> DataFrame:
    """Report each expected feed in each landing subfolder as missing, or as found with its size and payload shape."""
    files = find_feed_files(warehouse.spark, folder, warehouse.registry)
    found_files = with_shape(
        read_file_bodies(files.filter("http_status = 200"), folder)
    ).drop("body", "field_count")
    return found_files.unionByName(
        files.filter("http_status = 404").drop("path"), allowMissingColumns=True
    )


def _with_delivery_ids(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    return with_row_number(
        requests, "delivery_id", *SCOPE_COLUMNS, after=warehouse.last_id(DELIVERIES)
    )


def _append_deliveries(
    warehouse: Warehouse, responses: DataFrame, now: datetime
) -> DataFrame:
    with warehouse.release() as release:
        return release.append(
            DELIVERIES, responses.withColumn("received_at", timestamp_ntz_lit(now))
        )
