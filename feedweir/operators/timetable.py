"""Match arrivals and runs to slots in the daily timetable."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    count_if,
    expr,
    max_by,
    size,
    struct,
    try_element_at,
    when,
)

from feedweir.functions import status
from feedweir.functions.binding import complex_lit, let, with_columns_evaluated_once
from feedweir.functions.sql import Sql, is_one_of, quoted, text_literal
from feedweir.functions.status import has_status, is_done, is_failed
from feedweir.registry import Registry
from feedweir.settings import Slot, Timetable

SCHEDULER_CONTEXT = "scheduler"

# A feed that fails to load in the primary window is attempted again in the retry window.
PRIMARY_WINDOW = "eod_primary"
RETRY_WINDOW = "eod_retry"

_SECONDS_PER_DAY = 86_400


def _get_group_slots(feed_group: str, timetable: Timetable) -> list[Slot]:
    return [slot for slot in timetable.slots if slot.feed_group == feed_group]


def _local_seconds_expr(time_zone: str) -> Sql:
    """Convert `received_at` to local wall-clock time, in whole seconds since 1970-01-01."""
    local_time = f"convert_timezone('UTC', {text_literal(time_zone)}, received_at)"
    return f"CAST({local_time} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)"


def _latest_slot_expr(slots: Iterable[Slot], local_seconds: Sql) -> Sql:
    """Return the `label` and `start` of the latest slot at or before `local_seconds`, which may be on the previous day."""
    second_of_day = f"pmod({local_seconds}, {_SECONDS_PER_DAY})"

    def build_slot_struct(slot: Slot, days_back: int = 0) -> Sql:
        start = f"{local_seconds} - {second_of_day} + {slot.second_of_day - days_back * _SECONDS_PER_DAY}"
        return f"struct({text_literal(slot.label)} AS label, {start} AS start)"

    slots_desc = sorted(slots, key=lambda slot: slot.second_of_day, reverse=True)
    same_day_cases = " ".join(
        f"WHEN {second_of_day} >= {slot.second_of_day} THEN {build_slot_struct(slot)}"
        for slot in slots_desc
    )
    return f"CASE {same_day_cases} WHEN {local_seconds} IS NOT NULL THEN {build_slot_struct(slots_desc[0], days_back=1)} END"


def with_schedule_window(
    arrivals: DataFrame, registry: Registry, timetable: Timetable
) -> DataFrame:
    """Add `window_label`, `slot_date` and `delay_seconds` for the feed's latest slot at or before `received_at`."""

    def build_when_clause(feed_group: str) -> Sql:
        latest_slot = _latest_slot_expr(
            _get_group_slots(feed_group, timetable), "local_seconds"
        )
        return f"WHEN {is_one_of('lower(feed_name)', registry.group(feed_group))} THEN {latest_slot}"

    scheduled_groups = {spec.feed_group for spec in registry.feeds} & {
        slot.feed_group for slot in timetable.slots
    }
    with_local_time = with_columns_evaluated_once(
        arrivals, local_seconds=_local_seconds_expr(timetable.zone)
    )
    return with_columns_evaluated_once(
        with_local_time,
        slot=f"CASE {' '.join(map(build_when_clause, sorted(scheduled_groups)))} END",
    ).selectExpr(
        *map(quoted, arrivals.columns),
        "slot.label AS window_label",
        f"date_from_unix_date(CAST(floor(slot.start / {_SECONDS_PER_DAY}) AS int)) AS slot_date",
        "local_seconds - slot.start AS delay_seconds",
    )


def window_start(timetable: Timetable) -> Column:
    """Return a sort key: the start, in local seconds, of the latest slot of any feed group at or before `received_at`."""
    return expr(
        let(
            "seconds",
            _local_seconds_expr(timetable.zone),
            _latest_slot_expr(timetable.slots, "seconds"),
        )
    )["start"]


def compute_slot_coverage(
    ledger: DataFrame, registry: Registry, timetable: Timetable
) -> DataFrame:
    """Count done, failed, open and missed slots, and feeds recovered by the retry window, per scheduler and day."""
    labels_by_feed = {
        spec.feed_name: [
            group_slot.label
            for group_slot in _get_group_slots(spec.feed_group, timetable)
        ]
        for spec in registry.feeds
    }
    scheduled_windows = try_element_at(
        complex_lit(labels_by_feed, "map<string,array<string>>"), col("feed_name")
    )
    slot = when(
        array_contains(scheduled_windows, col("execution_window")),
        struct("feed_name", "execution_window"),
    )
    slot_statuses = (
        ledger.filter(col("execution_context").startswith(SCHEDULER_CONTEXT))
        .groupBy("execution_context", "requested_date", slot.alias("slot"))
        .agg(max_by("status", "run_id").alias("status"))
        .withColumn("status", expr("if(slot IS NULL, NULL, status)"))
    )

    def collect_done_feeds(window: str) -> Column:
        return collect_list(
            when(
                is_done() & (col("slot.execution_window") == window),
                col("slot.feed_name"),
            )
        )

    recovered_count = size(
        array_except(
            collect_done_feeds(RETRY_WINDOW), collect_done_feeds(PRIMARY_WINDOW)
        )
    )
    return slot_statuses.groupBy("execution_context", "requested_date").agg(
        count_if(is_done()).alias("done_slots"),
        count_if(is_failed()).alias("failed_slots"),
        count_if(has_status(status.STARTED)).alias("open_slots"),
        expr(
            f"{sum(map(len, labels_by_feed.values()))} - count(status) AS missed_slots"
        ),
        recovered_count.cast("bigint").alias("rescued_feeds"),
    )
