"""Tests for physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedweir import Warehouse
from feedweir.functions.json import _PARSES_EXACTLY
from feedweir.operators import quarantine, settlement
from feedweir.operators.screening import screen_deliveries
from feedweir.plans.bulk import BulkChanges
from feedweir.plans.load import load_deliveries
from feedweir.plans.queue import replay_queue
from feedweir.queries import NOW, changes, payloads, queue, runs
from feedweir.queries.inputs import price_changes
from feedweir.schemas import DELIVERIES
from tests.support import get_physical_plan
from tests.worlds import (
    make_company_rows,
    delivery,
    entry,
    sequence_deliveries,
    make_price_row,
)

SLOW_NODES = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "query",
    [
        payloads.explode_payloads,
        payloads.resolve_columns,
        payloads.validate_batches,
        payloads.check_constraints,
        payloads.foreign_key_violations,
        payloads.schema_drift,
        queue.retry_candidates,
    ],
)
def test_json_is_parsed_once_in_jvm(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("from_json(") == 1
    assert not any(node in plan for node in SLOW_NODES)


@pytest.mark.parametrize(
    "query",
    [
        changes.merge_counts,
        changes.snapshot_diff,
        runs.backfill_plan,
        runs.missing_feeds,
        runs.diagnostics_report,
    ],
)
def test_all_joins_are_equi_joins(spark, data_dir, query):
    assert not any(
        node in get_physical_plan(query(spark, data_dir)) for node in SLOW_NODES[1:]
    )


def test_screening_does_not_shuffle(spark, data_dir):
    warehouse = Warehouse.copy_of(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        screen_deliveries(warehouse.read(DELIVERIES), warehouse.registry)
    )


def test_screening_checks_body_for_precision_loss_once(warehouse_of):
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(delivery("Monthlyprice", make_price_row(1)))
    )
    assert (
        get_physical_plan(
            screen_deliveries(warehouse.read(DELIVERIES), warehouse.registry)
        ).count(_PARSES_EXACTLY)
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "EqualTo(requested_date,2024-03-30)" in get_physical_plan(
        runs.non_success_runs(spark, data_dir)
    )
    assert "body" not in get_physical_plan(runs.idempotency_gate(spark, data_dir))
    assert "ReadSchema: struct<batch_id:bigint,flag:string>" in get_physical_plan(
        changes.mass_delete_guard(spark, data_dir)
    )


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


@pytest.mark.parametrize(
    "job",
    [lambda bulk: bulk.apply(NOW), lambda bulk: bulk.counts().collect()],
    ids=["apply", "counts"],
)
def test_bulk_changes_are_read_at_most_three_times_without_broadcasts(
    spark, odd_dir, as_if_huge, job
):
    warehouse = Warehouse.copy_of(spark, odd_dir)
    changes_df, row_counter = with_row_counter(price_changes(warehouse))
    job(BulkChanges(warehouse, "monthlyprice", changes_df))
    assert 0 < row_counter.value <= 3 * price_changes(warehouse).count()


def test_replay_stages_queue_once_without_broadcasts(
    spark, odd_dir, as_if_huge, monkeypatch
):
    original_stage_entries = quarantine.stage_entries
    counts = []

    def spy_stage_entries(entries, registry):
        counted_df, row_counter = with_row_counter(entries)
        counts.append((row_counter, entries.count()))
        return original_stage_entries(counted_df, registry)

    monkeypatch.setattr(quarantine, "stage_entries", spy_stage_entries)
    replay_queue(Warehouse.copy_of(spark, odd_dir), NOW)
    ((row_counter, candidate_count),) = counts
    assert row_counter.value == candidate_count > 0


def test_settlement_sorts_only_deliveries_with_shared_scope(warehouse_of, monkeypatch):
    original_scan = settlement._BY_SCOPE.scan
    scanned_row_counts = []

    def spy_scan(df, **scans):
        scanned_row_counts.append(df.count())
        return original_scan(df, **scans)

    monkeypatch.setattr(settlement._BY_SCOPE, "scan", spy_scan)
    deliveries = [
        delivery(
            "Monthlyprice",
            make_price_row(1, month=n),
            execution_context=f"caller {min(n, 5)}",
        )
        for n in range(1, 7)
    ]
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        feed_deliveries=sequence_deliveries(*deliveries),
        rejected_ingestion_rows=[entry(1, "Monthlyprice", make_price_row(2))],
    )
    cycle_options = {"cycle_key": col("delivery_id") > 3, "replay_as": "windows"}
    outcomes_df = load_deliveries(
        warehouse, warehouse.read(DELIVERIES), now=NOW, **cycle_options
    )
    assert [row.status for row in outcomes_df.orderBy("delivery_id").collect()] == [
        "SUCCESS"
    ] * 5 + [None]
    assert set(scanned_row_counts) == {2}
