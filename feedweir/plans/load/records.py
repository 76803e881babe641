"""Run bookkeeping for a load: read the state left by earlier loads and record the results of this one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, lower, try_element_at

from feedweir.functions.binding import complex_lit
from feedweir.functions.dates import timestamp_ntz_lit
from feedweir.functions.status import is_done
from feedweir.operators import alerts, history, ledger, reports, streaks
from feedweir.operators.joins import (
    get_latest_per_key,
    lookup,
    union_all,
    upsert,
    with_match_flag,
)
from feedweir.operators.ordered import with_row_number
from feedweir.operators.screening import IS_SUCCESS
from feedweir.plans.bookkeeping import update_ledger
from feedweir.plans.load.context import LoadContext
from feedweir.schemas import (
    ALERTS,
    DELIVERY_COLUMNS,
    LAST_GOOD_PAYLOADS,
    LEDGER,
    DELIVERY_OUTCOMES,
    SCOPE_COLUMNS,
    SUMMARY,
)
from feedweir.session import in_background
from feedweir.sources.scratch import pin
from feedweir.sources.warehouse import Release, partitions_for

_GOLDEN_RATIO = (1 + 5**0.5) / 2


class RunRecords:
    """Reads and writes the control-table records for a load's runs.

    `requests` holds the load's deliveries without their bodies, plus the columns that `resolve_run_statuses` needs.
    Its `blocked` column is true when the request is not forced and its feed's circuit breaker is open.
    """

    def __init__(self, load: LoadContext):
        self._load = load
        self._warehouse = load.warehouse
        self._last_good = self._last_good_hashes()
        self.requests = pin(self._in_processing_order(self._described_requests()))

    def claim(self) -> None:
        """Mark the requested scopes as STARTED in the ledger, unless they are already done."""
        last_id = self._warehouse.last_id(LEDGER)
        scopes = self.requests.groupBy(*SCOPE_COLUMNS).agg(
            (F.min("step") + last_id).alias("run_id")
        )
        claim_scopes = partial(ledger.claim, scopes=scopes, now=self._load.started_at)
        with self._warehouse.release() as release:
            update_ledger(self._warehouse, release, self._load.days, claim_scopes)

    def remember_last_good(self, release: Release, runs: DataFrame) -> None:
        """Upsert the hash of each feed's latest merged payload for use by the next load."""
        latest_hashes = get_latest_per_key(
            runs.filter(IS_SUCCESS).select("feed_name", "payload_hash", "step"),
            ["feed_name"],
            "step",
        )
        release.replace(
            LAST_GOOD_PAYLOADS,
            upsert(self._last_good, latest_hashes.drop("step"), ["feed_name"]),
        )

    def finish(
        self,
        release: Release,
        runs: DataFrame,
        routed_rows: DataFrame,
        merge_effects: list[DataFrame],
    ) -> DataFrame:
        """Write the outcomes, ledger, summary and alerts for the resolved `runs`, and return the outcomes.

        Row counts are computed from `routed_rows` and each table's `merge_effects`.
        """
        outcomes = pin(self._outcomes(runs, routed_rows, merge_effects))
        with in_background(self._load.spark) as submit:
            submit(self._finish_scopes, release, outcomes)
            if self._load.settings.alerts:
                submit(
                    release.append,
                    ALERTS,
                    alerts.build_run_alerts(outcomes, "delivery", "delivery_id"),
                )
            return release.append(DELIVERY_OUTCOMES, outcomes)

    def _last_good_hashes(self) -> DataFrame:
        """Return each feed's latest merged payload hash, falling back to an imported ledger on the first load."""
        if self._warehouse.exists(LAST_GOOD_PAYLOADS):
            return self._warehouse.read(LAST_GOOD_PAYLOADS)
        return pin(
            ledger.get_last_good_hashes(self._warehouse.read(LEDGER)).select(
                "feed_name", "payload_hash"
            )
        )

    def _described_requests(self) -> DataFrame:
        requests = self._load.deliveries.select(
            *DELIVERY_COLUMNS, "forced", "fetch_seconds", "cycle"
        )
        prior_runs = self._warehouse.read(
            LEDGER, partitions=partitions_for(self._load.days)
        ).filter(self._load.on_days)
        requests = ledger.with_prior_status(requests, prior_runs)
        requests = lookup(
            requests,
            self._last_good.withColumnRenamed("payload_hash", "first_hash"),
            ["feed_name"],
        )
        return self._with_blocked(requests).withColumns(
            {
                "was_done": is_done("prior_status").eqNullSafe(True),
                "forced": col("forced") | lit(not self._load.settings.skip_done_scopes),
            }
        )

    def _with_blocked(self, requests: DataFrame) -> DataFrame:
        settings = self._load.settings
        if not settings.circuit_breaker:
            return requests.withColumn("blocked", lit(False))
        recent_attempts = streaks.get_attempts_since_last_done(
            streaks.get_finished_attempts(self._warehouse.read(LEDGER))
        )
        tripped_feeds = (
            streaks.compute_circuit_breaker_states(
                recent_attempts, settings.breaker_limit
            )
            .filter("breaker_open")
            .select("feed_name")
        )
        return with_match_flag(requests, pin(tripped_feeds), "blocked").withColumn(
            "blocked", expr("blocked AND NOT forced")
        )

    def _in_processing_order(self, requests: DataFrame) -> DataFrame:
        rank_by_feed = {spec.name: spec.load_rank for spec in self._load.registry.feeds}
        rank = try_element_at(
            complex_lit(rank_by_feed, "map<string,int>"), lower("feed_name")
        )
        sort_keys = ("cycle", rank.asc_nulls_last(), "received_at", "delivery_id")
        return with_row_number(
            requests, "step", *sort_keys, at_most=self._load.run_count
        )

    def _outcomes(
        self, runs: DataFrame, routed_rows: DataFrame, merge_effects: list[DataFrame]
    ) -> DataFrame:
        runs_with_counts = runs.join(
            history.count_received_per_batch(routed_rows, "step"), "step", "left"
        )
        if merge_effects:
            runs_with_counts = runs_with_counts.join(
                history.count_upserts_per_batch(union_all(merge_effects), "step"),
                "step",
                "left",
            )
        table_growth = expr("coalesce(table_growth, 0L)" if merge_effects else "0L")
        completion_columns = {
            "table_growth": table_growth,
            "finished_at": timestamp_ntz_lit(self._load.clock()),
        }
        return ledger.to_ledger_records(runs_with_counts).withColumns(
            completion_columns
        )

    def _duration(self, outcomes: DataFrame) -> Column:
        """Return a run's duration in seconds: its fetch time plus the load time prorated by row count."""
        load_seconds = (self._load.clock() - self._load.started_at).total_seconds()
        seconds_per_row = load_seconds and load_seconds / (
            outcomes.agg(F.sum("rows_received")).first()[0] or 1
        )
        # Plain rounding would turn thousands of short durations into zeros. Dither with uniform offsets to preserve their sum.
        offset = col("step") * _GOLDEN_RATIO % 1
        return floor(
            coalesce("fetch_seconds", lit(0))
            + col("rows_received") * seconds_per_row
            + offset
        )

    def _finish_scopes(self, release: Release, outcomes: DataFrame) -> None:
        """Record the outcome of each scope's last processed delivery in the ledger and refresh the daily summary."""
        days = self._load.days
        started_at = timestamp_ntz_lit(self._load.started_at)
        latest_outcomes = get_latest_per_key(
            outcomes.filter("status IS NOT NULL"), SCOPE_COLUMNS, "step"
        ).withColumns(
            {
                "run_id": lit(None).cast("bigint"),
                "started_at": started_at,
                "duration_seconds": self._duration(outcomes),
            }
        )
        updated_ledger = update_ledger(
            self._warehouse,
            release,
            days,
            partial(ledger.finish, outcomes=latest_outcomes),
        )
        release.replace(
            SUMMARY,
            reports.refresh_summary(
                self._warehouse.read(SUMMARY), updated_ledger, days
            ),
        )
