"""State shared by all steps of a load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, collect_set, count, lit

from feedweir.functions.binding import complex_lit
from feedweir.functions.dates import utc_now
from feedweir.operators.payloads import matches_tables
from feedweir.plans.load.failures import Broken
from feedweir.settings import Settings
from feedweir.sources.scratch import Scratch
from feedweir.sources.warehouse import Warehouse


class LoadContext:
    """Inputs and shared state for a single load.

    `deliveries` has `run_count` rows, each with a `cycle` from 1 to `cycles`. `days` lists the dates the load covers.
    `tables` holds a snapshot of each target table from the start of the load; failed (`broken`) tables are empty.
    `windows` holds the retry window name for each cycle if the load replays the queue, and is empty otherwise.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        scratch: Scratch,
        deliveries: DataFrame,
        cycle_key: Column,
        days: Sequence[date],
        replay_as: str | None,
        now: datetime | None,
        settings: Settings,
        failed_tables: Broken,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.registry = warehouse.registry
        self.broken = failed_tables
        self.tables = {
            name: (
                warehouse.empty(name) if name in failed_tables else warehouse.read(name)
            )
            for name in self.registry.tables
        }
        self.is_loadable = (
            ~matches_tables(*failed_tables).eqNullSafe(True)
            if failed_tables
            else lit(True)
        )
        self.scratch = scratch
        self.settings = settings
        self._now = now
        self.started_at = self.clock()

        # The number of distinct cycles and dates is bounded by the calendar, so they are safe to collect to the driver.
        cycle_key = cycle_key.cast("bigint")
        delivery_stats = deliveries.agg(
            count("*"), collect_set(cycle_key), collect_set("requested_date")
        )
        self.run_count, cycle_keys, requested_dates = delivery_stats.first()
        self.cycles = max(len(cycle_keys), 1)
        replay_enabled = replay_as is not None and settings.replay
        self.windows = (
            [f"{replay_as} {key}" for key in sorted(cycle_keys) or [0]]
            if replay_enabled
            else []
        )
        self.days = sorted({*days, *requested_dates})
        self.on_days = col("requested_date").isin(self.days)
        cycle = array_position(
            complex_lit(sorted(cycle_keys), "array<bigint>"), cycle_key
        )
        self.deliveries = deliveries.withColumn("cycle", cycle.cast("int"))

    def clock(self) -> datetime:
        return self._now or utc_now()
