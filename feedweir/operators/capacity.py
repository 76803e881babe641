"""Capacity planning and forecasting: change volume, load duration and failure risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from feedweir.functions import status
from feedweir.functions.sql import quoted
from feedweir.functions.status import has_status, is_failed
from feedweir.operators.joins import lookup
from feedweir.operators.merge import key_is_complete
from feedweir.operators.ordered import OrderedGroups, last_before, sum_before
from feedweir.registry import TableSpec
from feedweir.session import run_concurrently
from feedweir.sources.scratch import pin

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_changed_keys(
    bulk_df: DataFrame, spec: TableSpec, owner_column: str, window_days: int = 7
) -> DataFrame:
    """Count change rows per requested date, and estimate distinct daily owners, daily keys and trailing-window keys.

    The input is scanned once; the window estimate is a union of the daily sketches.
    """
    daily_sketches = (
        bulk_df.filter(key_is_complete(spec))
        .groupBy("requested_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(owner_column), _SKETCH_BITS).alias("owners"),
            hll_sketch_agg(xxhash64(*spec.key), _SKETCH_BITS).alias("keys"),
        )
    )
    rolling_estimates = (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {window_days - 1}))")
        )
        .groupBy(expr("date_add(requested_date, age) AS requested_date"))
        .agg(
            expr("max(if(age = 0, row_count, NULL)) AS row_count"),
            expr(
                "max(if(age = 0, hll_sketch_estimate(owners), NULL)) AS day_companies"
            ),
            expr("max(if(age = 0, hll_sketch_estimate(keys), NULL)) AS day_keys"),
            expr("hll_sketch_estimate(hll_union_agg(keys)) AS week_keys"),
        )
    )
    return rolling_estimates.filter("row_count IS NOT NULL")


def heavy_hitters(
    df: DataFrame, column: str, min_fraction: float = 0.0015
) -> DataFrame:
    """Return the values of `column` that account for at least `min_fraction` of its non-null rows.

    With partial aggregation, a hot key contributes only one row per task to the shuffle.
    """
    non_null_df = df.filter(isnotnull(column))
    value_counts = non_null_df.groupBy(column).agg(count("*").alias("estimated_rows"))
    counts_with_total = value_counts.withColumn(
        "total_rows", non_null_df.selectExpr("count(*)").scalar()
    )
    return counts_with_total.filter(f"estimated_rows >= total_rows * {min_fraction}D")


def duration_quantiles(ledger: DataFrame) -> DataFrame:
    """Return each feed's approximate p50, p95 and p99 run durations, and the maximum."""
    finished_runs = ledger.filter(
        ~has_status(status.STARTED) & isnotnull("duration_seconds")
    )
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "duration_seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        finished_runs.groupBy("feed_name")
        .agg(
            count("*").alias("runs"),
            quantiles.alias("quantiles"),
            F.max("duration_seconds").alias("max_seconds"),
        )
        .selectExpr(
            "feed_name",
            "runs",
            *(f"quantiles[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)),
            "max_seconds",
        )
    )


def _successful_loads_with_counts(ledger: DataFrame) -> DataFrame:
    return ledger.filter(has_status(status.SUCCESS) & isnotnull("rows_received"))


def fit_duration_regression(
    ledger: DataFrame, forecast_rows: int = 50_000
) -> DataFrame:
    """Fit a least-squares regression of load duration on row count per feed, and predict at `forecast_rows`."""
    coefficients = (
        _successful_loads_with_counts(ledger)
        .filter("duration_seconds IS NOT NULL")
        .groupBy("feed_name")
        .agg(
            count("*").alias("runs"),
            expr("regr_intercept(duration_seconds, rows_received) AS base_seconds"),
            expr("regr_slope(duration_seconds, rows_received) AS seconds_per_row"),
            expr("min(rows_received) < max(rows_received) AS sizes_differ"),
        )
    )
    forecast_expr = f"base_seconds + seconds_per_row * {forecast_rows} AS {quoted(f'seconds_for_{forecast_rows}')}"
    return (
        coefficients.filter("sizes_differ")
        .drop("sizes_differ")
        .selectExpr("*", forecast_expr)
    )


def trailing_medians(loads: DataFrame, window_days: int) -> DataFrame:
    """Return `baseline_runs` and the exact `median_rows` per feed and date, over loads in the preceding `window_days`.

    The median is computed from a cumulative histogram, so no task has to hold all of a feed's loads.
    """
    group_keys = ["feed_name", "requested_date"]
    histogram = pin(
        loads.groupBy(*group_keys, "rows_received")
        .count()
        .withColumn("later", expr(f"explode(sequence(1, {window_days}))"))
        .groupBy(
            "feed_name",
            expr("date_add(requested_date, later) AS requested_date"),
            "rows_received",
        )
        .agg(F.sum("count").alias("runs"))
    )
    bin_count = histogram.count()
    size_ordering = OrderedGroups(group_keys, ["rows_received"])
    cumulative_df = size_ordering.scan(
        size_ordering.split(histogram, bin_count), smaller=sum_before("runs")
    )
    totals = histogram.groupBy(*group_keys).agg(F.sum("runs").alias("baseline_runs"))
    is_median_bin = "baseline_runs BETWEEN 2 * smaller AND 2 * (smaller + runs)"
    median_bins = lookup(cumulative_df, totals, group_keys, "inner", bin_count).filter(
        is_median_bin
    )
    return median_bins.groupBy(*group_keys, "baseline_runs").agg(
        avg("rows_received").alias("median_rows")
    )


def volume_anomalies(
    ledger: DataFrame, window_days: int = 7, factor: int = 5, min_runs: int = 3
) -> DataFrame:
    """Return successful loads that are more than `factor` times larger or smaller than their feed's trailing median."""
    loads = _successful_loads_with_counts(ledger).select(
        "run_id", "feed_name", "requested_date", "rows_received"
    )
    baselines = pin(
        trailing_medians(loads, window_days).filter(f"baseline_runs >= {min_runs}")
    )
    direction_expr = f"""CASE WHEN rows_received > median_rows * {factor} THEN 'high'
                         WHEN rows_received * {factor}D < median_rows THEN 'low' END AS direction"""
    return (
        lookup(loads, baselines, ["feed_name", "requested_date"], "inner")
        .selectExpr(
            "run_id",
            "feed_name",
            "rows_received",
            "baseline_runs",
            "median_rows",
            direction_expr,
        )
        .filter("direction IS NOT NULL")
    )


def with_recent_run_stats(ledger: DataFrame, depth: int) -> DataFrame:
    """Return each finished run's `failed` label and its feed's point-in-time features as of the run's start.

    `recent_runs` counts the latest finished runs, up to `depth`, and `recent_failures` counts the failures among
    them. `last_outcome` is 1 for a failure, 0 for a completed run and -1 if there is no previous run.
    """
    runs = ledger.filter(~has_status(status.STARTED)).withColumn("failed", is_failed())
    # Starts sort before finishes with the same timestamp, and a run's finish time is clamped to its start time.
    events = runs.selectExpr(
        "feed_name",
        "run_id",
        "requested_date",
        "failed",
        """inline(array_compact(array(
            struct(started_at AS time, false AS is_finish),
            if(finished_at IS NULL, NULL, struct(greatest(started_at, finished_at) AS time, true AS is_finish)))))""",
    )
    cumulative_df = pin(
        OrderedGroups(["feed_name"], ["time", "is_finish", "run_id"]).split_and_scan(
            events,
            finished=sum_before("CAST(is_finish AS int)"),
            failures=sum_before("CAST(is_finish AND failed AS int)"),
            last_outcome=last_before("if(is_finish, CAST(failed AS int), NULL)"),
        )
    )
    finish_events = cumulative_df.filter("is_finish")
    lagged_df = finish_events.selectExpr(
        "feed_name", f"finished + {depth} AS finished", "failures AS older_failures"
    )
    return lookup(
        cumulative_df.filter("NOT is_finish"), lagged_df, ["feed_name", "finished"]
    ).selectExpr(
        "run_id",
        "requested_date",
        "failed",
        f"least(finished, {depth}) AS recent_runs",
        "failures - coalesce(older_failures, 0) AS recent_failures",
        "coalesce(last_outcome, -1) AS last_outcome",
    )


def predict_failure_risk(
    ledger: DataFrame,
    train_before: date,
    depth: int = 10,
    prior_weight: int = 5,
    baseline_weight: int = 50,
) -> DataFrame:
    """Predict the failure `risk` at start time for runs requested on or after `train_before`.

    The baseline is the feed's recent failure rate, smoothed towards the overall rate with a pseudo-count of
    `prior_weight`. The model learns the observed failure rate for each feature combination from earlier dates,
    then blends it with the baseline, which has a pseudo-count of `baseline_weight`.
    """
    feature_columns = ["recent_runs", "recent_failures", "last_outcome"]
    is_training = col("requested_date") < train_before
    training_runs = ledger.filter(is_training & ~has_status(status.STARTED))
    overall_rate = training_runs.select(
        (count_if(is_failed()) + 0.5) / (count("*") + 1)
    ).scalar()

    # Build training features from training runs only; otherwise a late backfill would leak holdout outcomes.
    train_features, all_features = run_concurrently(
        ledger.sparkSession,
        lambda: with_recent_run_stats(ledger.filter(is_training), depth),
        lambda: with_recent_run_stats(ledger, depth),
    )
    outcome_counts = train_features.groupBy(*feature_columns).agg(
        count("*").alias("seen"), count_if("failed").alias("seen_failing")
    )
    max_combinations = 3 * (depth + 1) ** 2
    baseline_rate = (
        f"(recent_failures + {prior_weight} * overall) / (recent_runs + {prior_weight})"
    )
    risk_expr = f"(coalesce(seen_failing, 0) + {baseline_weight} * {baseline_rate}) / (coalesce(seen, 0) + {baseline_weight}) AS risk"
    scoring_df = lookup(
        all_features.filter(~is_training),
        outcome_counts,
        feature_columns,
        "left",
        max_combinations,
    )
    return scoring_df.withColumn("overall", overall_rate).selectExpr(
        "run_id", "failed", risk_expr
    )
