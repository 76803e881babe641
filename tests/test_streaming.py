"""Tests that streams match batch results regardless of micro-batch boundaries, input order and restarts."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from feedweir import Warehouse
from feedweir.queries import load_query_sql
from feedweir.schemas import ALERTS, DELIVERIES, LEDGER, QUEUE, REFUSED_PAYLOADS
from feedweir.sources.scratch import Scratch
from feedweir.streaming import changes, deliveries, runner, runs
from feedweir.streaming.runner import StreamJob
from tests.model import expected
from tests.model.store import Store, read
from tests.support import assert_same_rows, collect_rows, run_sql
from tests.worlds import (
    INPUT_SCHEMAS,
    NOW,
    append_parquet_file,
    make_company_rows,
    delivery,
    entry,
    sequence_deliveries,
    make_price_row,
)

BULK_TABLE = "price_changes"


class CrashAfterPublish(Scratch):
    """Simulate a stream failure after its tables are published but before its checkpoint is committed."""

    def __exit__(self, *error):
        super().__exit__(*error)
        if error[0] is None:
            raise ConnectionError("stopped on purpose")


@pytest.fixture
def in_pieces(spark, odd_dir, warehouse_of, monkeypatch):
    """Provide a runner that streams inputs in two random halves, crashing after the first, and returns the warehouse."""

    def run_with_restart(streamed_tables: list[str], start_query) -> Warehouse:
        tables = {name: read(odd_dir, name) for name in INPUT_SCHEMAS}
        shuffled = {
            name: Random(7).sample(tables[name], len(tables[name]))
            for name in streamed_tables
        }
        warehouse = warehouse_of(
            **tables | {name: rows[::2] for name, rows in shuffled.items()}
        )
        seed_dir = warehouse.seed_path(streamed_tables[0]).rpartition("/")[0]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(runner, "Scratch", CrashAfterPublish)
            start_query(StreamJob(warehouse, "result")).awaitTermination()
        for name, rows in shuffled.items():
            append_parquet_file(seed_dir, name, rows[1::2])
        restarted = Warehouse(spark, warehouse.root, seed_dir)
        start_query(StreamJob(restarted, "result")).awaitTermination()
        assert restarted.mark("stream result") == 1
        return restarted

    return run_with_restart


def _bulk(job):
    return job.warehouse.stream(BULK_TABLE, INPUT_SCHEMAS[BULK_TABLE])


SQL_REFERENCE_STREAMS = {
    "stream_latest_changes": (
        BULK_TABLE,
        lambda job: changes.upsert_latest_changes(
            job, _bulk(job), job.warehouse.registry.tables["monthlyprice"]
        ),
    ),
    "stream_delete_monitor": (
        BULK_TABLE,
        lambda job: changes.monitor_deletes(job, _bulk(job)),
    ),
    "stream_daily_summary": (
        LEDGER,
        lambda job: runs.upsert_daily_summary(job, job.warehouse.stream(LEDGER)),
    ),
    "stream_circuit_breaker": (
        LEDGER,
        lambda job: runs.track_circuit_breakers(job, job.warehouse.stream(LEDGER)),
    ),
}


@pytest.mark.parametrize("name", SQL_REFERENCE_STREAMS)
def test_stream_matches_sql_reference_after_restart(in_pieces, odd_dir, name):
    table, start_query = SQL_REFERENCE_STREAMS[name]
    assert_same_rows(
        in_pieces([table], start_query).read("result"),
        run_sql(odd_dir, load_query_sql(name))[1],
    )


def test_out_of_order_deliveries_match_arrival_order_result(in_pieces, odd_dir):
    warehouse = in_pieces(
        [DELIVERIES],
        lambda job: deliveries.ingest_table(
            job, job.warehouse.stream(DELIVERIES), "monthlyprice", NOW
        ),
    )
    store = Store(odd_dir)
    assert_same_rows(warehouse.read("monthlyprice"), expected.stream_ingest_feed(store))
    assert warehouse.read(QUEUE).count() == len(store.queue)
    invalid_ids = [
        (row["delivery_id"],)
        for row, payload in store.data_deliveries("monthlyprice")
        if not payload.is_valid
    ]
    rejected_df = warehouse.read(REFUSED_PAYLOADS).filter(
        "failed_step IN ('validation', 'constraint') AND error_message IS NOT NULL"
    )
    assert_same_rows(rejected_df.select("origin_id"), invalid_ids)


def test_queue_entry_is_released_regardless_of_parent_arrival_order(in_pieces, odd_dir):
    def start_query(job):
        return deliveries.release_on_arrival(
            job, job.warehouse.stream(QUEUE), job.warehouse.stream(DELIVERIES)
        )

    expected_rows = list(expected.stream_late_parents(Store(odd_dir)))
    assert expected_rows
    assert_same_rows(
        in_pieces([QUEUE, DELIVERIES], start_query).read("result"), expected_rows
    )


@pytest.mark.parametrize(("company_hour", "windows"), [(12, 2), (1, 1)])
def test_scheduler_counts_one_retry_per_window_across_restarts_and_micro_batches(
    warehouse_of, tmp_path, monkeypatch, company_hour, windows
):
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            delivery("Monthlyprice", make_price_row(1))
        ),
        rejected_ingestion_rows=[entry(1, "Monthlyprice", make_price_row(2))],
    )

    def run_stream():
        job = StreamJob(warehouse, "scheduler")
        deliveries.run_scheduler(
            job, warehouse.stream(DELIVERIES), NOW
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(runner, "Scratch", CrashAfterPublish)
        run_stream()
    company_delivery = delivery(
        "Company_master",
        *make_company_rows(1),
        received_at=datetime(2024, 3, 30, company_hour),
    )
    append_parquet_file(
        tmp_path / "seed", DELIVERIES, sequence_deliveries(company_delivery, first_id=2)
    )
    run_stream()
    assert collect_rows(warehouse.read("monthlyprice").select("fincode")) == [(1,)]
    retries_df = warehouse.read(QUEUE).select("reject_id", "retry_count", "resolved")
    assert_same_rows(retries_df, [(1, windows, False), (2, windows - 1, True)])


@pytest.mark.parametrize("files_at_once", [1, 3])
def test_last_retry_outcome_is_independent_of_micro_batch_size(
    warehouse_of, tmp_path, files_at_once
):
    warehouse = warehouse_of(
        rejected_ingestion_rows=[
            entry(code, "Monthlyprice", make_price_row(code), retry_count=4)
            for code in (1, 2)
        ]
    )
    for delivery_id, fincode in enumerate((9, 1), 1):
        delivery_rows = sequence_deliveries(
            delivery("Company_master", *make_company_rows(fincode)),
            first_id=delivery_id,
        )
        append_parquet_file(tmp_path / "seed", DELIVERIES, delivery_rows)
    stream_df = warehouse.stream(DELIVERIES, maxFilesPerTrigger=str(files_at_once))
    deliveries.run_scheduler(
        StreamJob(warehouse, "scheduler"), stream_df, NOW
    ).awaitTermination()
    assert collect_rows(warehouse.read("monthlyprice").select("fincode")) == [(1,)]
    retries_df = warehouse.read(QUEUE).selectExpr(
        "reject_id", "retry_count", "resolved", "size(charged_for)"
    )
    assert_same_rows(retries_df, [(1, 4, True, 0), (2, 5, False, 1)])
    assert warehouse.read(ALERTS).filter("origin_id = 2").count() == 1
