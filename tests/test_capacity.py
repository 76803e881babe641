"""Tests for the error bounds of approximate aggregates and for the failure risk model on held-out dates."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, when

from feedweir import Warehouse
from feedweir.operators import capacity
from feedweir.queries import changes, runs
from feedweir.schemas import LEDGER
from tests.model.store import DONE_STATUSES, read
from tests.support import assert_same_rows

SPLIT_DATE = date(2024, 3, 24)


@pytest.fixture(scope="module")
def larger_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["larger_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_finished_runs(data_dir):
    return [
        run | {"failed": run["status"] not in DONE_STATUSES}
        for run in read(data_dir, LEDGER)
        if run["status"] != "STARTED"
    ]


def get_prior_outcomes(run, finished_runs):
    """Return the failure flags of the feed's last ten runs that finished before `run` started."""

    def finish_key(other):
        return (
            max(other["finished_at"], other["started_at"] or datetime.min),
            other["run_id"],
        )

    feed_runs = [
        r
        for r in finished_runs
        if r["feed_name"] == run["feed_name"] and r["finished_at"]
    ]
    return [
        r["failed"]
        for r in sorted(feed_runs, key=finish_key)
        if finish_key(r)[0] < (run["started_at"] or datetime.min)
    ][-10:]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    keys = defaultdict(list)
    for row in read(folder, "price_changes"):
        if None not in (key := (row["fincode"], row["month"], row["year"])):
            keys[row["requested_date"]].append(key)
    estimates = {
        day: rest for day, *rest in changes.approx_changed_keys(spark, folder).collect()
    }
    assert estimates.keys() == keys.keys()
    for day, (row_count, *approx_counts) in estimates.items():
        weekly_keys = {
            key
            for offset in range(7)
            for key in keys.get(day - timedelta(days=offset), ())
        }
        assert row_count == len(keys[day])
        exact_counts = [
            len({key[0] for key in keys[day]}),
            len(set(keys[day])),
            len(weekly_keys),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_duration_quantiles_are_within_rank_error_bound(spark, folder):
    durations = defaultdict(list)
    for run in read_finished_runs(folder):
        if run["duration_seconds"] is not None:
            durations[run["feed_name"]].append(run["duration_seconds"])
    estimates = {
        feed: rest for feed, *rest in runs.approx_run_durations(spark, folder).collect()
    }
    assert estimates.keys() == durations.keys()
    for feed, (count, *quantiles, max_duration) in estimates.items():
        assert (count, max_duration) == (len(durations[feed]), max(durations[feed]))
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(sorted(durations[feed]), 1)
                if duration == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_recent_run_stats_are_computed_as_of_run_start(spark, larger_dir, as_if_huge):
    finished_runs = read_finished_runs(larger_dir)
    prior_outcomes = [
        (run["run_id"], get_prior_outcomes(run, finished_runs)) for run in finished_runs
    ]
    stats_df = capacity.with_recent_run_stats(
        Warehouse.copy_of(spark, larger_dir).read(LEDGER), depth=10
    )
    assert_same_rows(
        stats_df.select("run_id", "recent_runs", "recent_failures", "last_outcome"),
        [
            (run_id, len(recent), sum(recent), int(recent[-1]) if recent else -1)
            for run_id, recent in prior_outcomes
        ],
    )


def test_risk_model_outperforms_recent_failure_rate_on_held_out_dates(
    spark, larger_dir
):
    finished_runs = read_finished_runs(larger_dir)
    train_labels = [
        run["failed"] for run in finished_runs if run["requested_date"] < SPLIT_DATE
    ]
    held_out_runs = [
        run for run in finished_runs if run["requested_date"] >= SPLIT_DATE
    ]
    risks = {
        row.run_id: row.risk
        for row in runs.run_failure_risk(spark, larger_dir).collect()
    }
    assert risks.keys() == {run["run_id"] for run in held_out_runs}

    def predict_baseline(run):
        recent = get_prior_outcomes(run, finished_runs)
        return (sum(recent) + 5 * sum(train_labels) / len(train_labels)) / (
            len(recent) + 5
        )

    def log_loss(predict):
        return -sum(
            math.log(predict(run) if run["failed"] else 1 - predict(run))
            for run in held_out_runs
        )

    assert log_loss(lambda run: risks[run["run_id"]]) < log_loss(predict_baseline)


def test_risk_model_does_not_leak_future_outcomes(spark, larger_dir):
    ledger_df = Warehouse.copy_of(spark, larger_dir).read(LEDGER)
    is_future = (col("requested_date") >= SPLIT_DATE) & expr(
        "finished_at >= '2024-03-27' AND status <> 'STARTED'"
    )
    altered_df = ledger_df.withColumn(
        "status", when(is_future, "FAILED").otherwise(col("status"))
    )
    early_runs_df = ledger_df.filter("started_at <= '2024-03-27'").select("run_id")
    risk_dfs = (
        capacity.predict_failure_risk(df, SPLIT_DATE)
        .join(early_runs_df, "run_id")
        .drop("failed")
        for df in (ledger_df, altered_df)
    )
    assert_same_rows(*risk_dfs)


def test_risks_stay_between_zero_and_one_without_training_data(spark, odd_dir):
    risks = [
        row.risk
        for row in runs.run_failure_risk(spark, odd_dir, date(2000, 1, 1)).collect()
    ]
    assert len(risks) == len(read_finished_runs(odd_dir)) and all(
        0 < risk < 1 for risk in risks
    )
