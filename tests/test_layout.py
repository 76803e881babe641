"""Tests for storage layout: jobs rewrite only affected partitions, and bucketed tables are never shuffled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrame

from feedweir import Warehouse
from feedweir.operators.merge import SplitTable, merge_changes
from feedweir.plans import bookkeeping, intake, maintenance, queue, runs, tables
from feedweir.plans.bulk import BulkChanges
from feedweir.queries import load_query_sql
from feedweir.schemas import (
    ALERTS,
    ARCHIVE,
    DELIVERIES,
    LEDGER,
    DELIVERY_OUTCOMES,
    QUEUE,
    REFUSED_PAYLOADS,
    REGISTRY,
    ROW_COUNT_COLUMNS,
)
from feedweir.streaming import changes as change_streams
from feedweir.streaming import deliveries as delivery_streams
from feedweir.streaming.runner import StreamJob
from tests.model import expected
from tests.model.store import Store, read
from tests.support import assert_same_rows, collect_rows, run_sql
from tests.worlds import (
    FEEDS,
    INPUT_SCHEMAS,
    NOW,
    TODAY,
    append_parquet_file,
    make_body,
    make_company_rows,
    delivery,
    entry,
    sequence_deliveries,
    make_price_row,
    run,
)

NUM_BUCKETS = 3
PRICES = "monthlyprice"


def get_partition_files(table: DataFrame, partition: str) -> set[str]:
    return {file for file in table.inputFiles() if f"/{partition}/" in file}


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that reads one fails."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(file).path)) for file in files)
    }
    assert original_contents
    for path in original_contents:
        path.write_text("not Parquet at all")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def get_unmatched_partition_files(table: DataFrame, condition: str) -> set[str]:
    """Return the files in partitions where no row matches the condition."""
    matched_partitions = {
        file.rpartition("/")[0]
        for (file,) in table.filter(condition).selectExpr("input_file_name()").collect()
    }
    return {
        file
        for file in table.inputFiles()
        if file.rpartition("/")[0] not in matched_partitions
    }


def max_files_per_partition(table: DataFrame) -> int:
    return max(Counter(file.rpartition("/")[0] for file in table.inputFiles()).values())


def bulk_row(batch_id: int, row: dict) -> dict:
    metadata = {"requested_date": TODAY, "received_at": NOW, "sent_fields": ["close"]}
    return {"batch_id": batch_id, "row_seq": row["year"], **metadata, **row}


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the plan and return the total shuffle records written. Adaptive query execution must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count


@pytest.fixture
def bucketed(warehouse_of, odd_dir) -> Warehouse:
    """Return a warehouse seeded with the randomized test data, with every target table bucketed."""
    input_tables = {name: read(odd_dir, name) for name in INPUT_SCHEMAS}
    warehouse = warehouse_of(
        **input_tables | {REGISTRY: [feed | {"buckets": NUM_BUCKETS} for feed in FEEDS]}
    )
    for table in warehouse.registry.tables:
        maintenance.compact(warehouse, table)
    return warehouse


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles use as many tasks as large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


ONE_ROW_MERGES = {
    "load": lambda wh: runs.load_day(wh, "30032024", now=NOW),
    "ingest": lambda wh: tables.ingest_table(wh, PRICES, wh.read(DELIVERIES), NOW),
    "replay": lambda wh: queue.replay_queue(wh, NOW),
    "bulk": lambda wh: BulkChanges(
        wh, PRICES, wh.read("price_changes", INPUT_SCHEMAS["price_changes"])
    ).apply(NOW),
    "stream": lambda wh: delivery_streams.ingest_table(
        StreamJob(wh, "prices"), wh.stream(DELIVERIES), PRICES, NOW
    ).awaitTermination(),
}


@pytest.mark.parametrize("job", ONE_ROW_MERGES)
def test_single_row_merge_does_not_read_or_rewrite_other_partitions(warehouse_of, job):
    change = make_price_row(1, close=2.0)
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        monthlyprice=[
            make_price_row(1, close=1.0) | {"year": year} for year in range(2015, 2025)
        ],
        feed_deliveries=sequence_deliveries(delivery("Monthlyprice", change)),
        rejected_ingestion_rows=[entry(1, "Monthlyprice", change)],
        price_changes=[bulk_row(1, change)],
    )
    maintenance.compact(warehouse, PRICES)
    unaffected_files = get_unmatched_partition_files(
        warehouse.read(PRICES), "year = 2024"
    )
    with unreadable(unaffected_files):
        ONE_ROW_MERGES[job](warehouse)
    assert unaffected_files < set(warehouse.read(PRICES).inputFiles())
    assert collect_rows(
        warehouse.read(PRICES).selectExpr("count(*)", "sum(close)")
    ) == [(10, 11)]


def test_single_row_micro_batch_does_not_read_or_rewrite_other_state_partitions(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        price_changes=[
            bulk_row(1, make_price_row(1) | {"year": year})
            for year in range(2015, 2025)
        ]
    )
    job = StreamJob(warehouse, "latest")
    spec = warehouse.registry.tables[PRICES]
    stream_df = warehouse.stream("price_changes", INPUT_SCHEMAS["price_changes"])
    change_streams.upsert_latest_changes(job, stream_df, spec).awaitTermination()
    append_parquet_file(
        tmp_path / "seed", "price_changes", [bulk_row(2, make_price_row(1, "D"))]
    )
    unaffected_files = get_unmatched_partition_files(job.result(), "year = 2024")
    with unreadable(unaffected_files):
        change_streams.upsert_latest_changes(job, stream_df, spec).awaitTermination()
    assert unaffected_files < set(job.result().inputFiles())
    assert dict(collect_rows(job.result().groupBy("flag").count())) == {"A": 9, "D": 1}


def test_large_merge_writes_one_file_per_small_partition(
    warehouse_of, as_if_huge, many_tasks
):
    prices = [
        make_price_row(fincode, close=1.0) | {"year": year}
        for fincode in range(30)
        for year in range(2020, 2025)
    ]
    warehouse = warehouse_of(
        company_master=make_company_rows(*range(30)),
        monthlyprice=prices,
        price_changes=[bulk_row(1, row | {"close": 2.0}) for row in prices[:100]],
    )
    merged_df = ONE_ROW_MERGES["bulk"](warehouse)
    assert collect_rows(merged_df.selectExpr("count(*)", "sum(close)")) == [(150, 250)]
    assert max_files_per_partition(merged_df) == 1


def test_compaction_writes_one_file_per_small_partition(
    spark, warehouse_of, many_tasks
):
    warehouse = warehouse_of(company_master=make_company_rows(*range(200)))
    with warehouse.release() as release:
        release.replace("numbers", spark.range(200), partition_by="id % 3")
    for name in ("company_master", "numbers"):
        maintenance.compact(warehouse, name)
        assert warehouse.read(name).count() == 200
        assert max_files_per_partition(warehouse.read(name)) == 1


def test_merge_is_correct_after_partitioning_changes(warehouse_of):
    warehouse = warehouse_of(
        company_master=make_company_rows(*range(40)),
        feed_deliveries=sequence_deliveries(
            delivery(
                "Company_master", {"fincode": 7, "flag": "D"}, *make_company_rows(8, 50)
            )
        ),
    )
    maintenance.compact(warehouse, "company_master")
    repartitioned_specs = [
        replace(spec, partitions=1_000) for spec in warehouse.registry.feeds
    ]
    maintenance.register(warehouse, repartitioned_specs)
    for _ in range(2):
        merged_df = tables.ingest_table(
            warehouse, "company_master", warehouse.read(DELIVERIES), NOW
        )
        assert sorted(code for (code,) in merged_df.select("fincode").collect()) == [
            *range(7),
            *range(8, 40),
            50,
        ]


def test_daily_fetch_and_load_do_not_read_other_dates(warehouse_of):
    warehouse = warehouse_of()

    def fetch_and_load(day, fincode):
        requests = intake.build_due_requests(warehouse, [day], feeds=["Company_master"])
        response = (200, make_body(*make_company_rows(fincode)))
        now = NOW + (day - TODAY)
        intake.fetch_deliveries(warehouse, requests, lambda *request: response, now)
        runs.load_day(warehouse, f"{day:%d%m%Y}", now=now)

    fetch_and_load(TODAY - timedelta(days=1), 1)
    id_columns = {
        DELIVERIES: "delivery_id",
        DELIVERY_OUTCOMES: "delivery_id",
        LEDGER: "run_id",
        ARCHIVE: "payload_id",
    }
    with unreadable(
        file
        for name in id_columns
        for file in warehouse.read(name).inputFiles()
        if "release=" in file
    ):
        fetch_and_load(TODAY, 2)
    for name, id_column in id_columns.items():
        assert sorted(collect_rows(warehouse.read(name).select(id_column))) == [
            (1,),
            (2,),
        ]


def test_empty_append_creates_no_directory(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    with warehouse.release() as release:
        for name in (ALERTS, REFUSED_PAYLOADS):
            assert release.append(name, warehouse.empty(name)).isEmpty()
    assert warehouse.read(ALERTS).isEmpty() and not list(
        tmp_path.glob("warehouse/*/release=*")
    )


def test_claim_runs_does_not_rewrite_other_ledger_partitions(warehouse_of):
    yesterday = TODAY - timedelta(days=1)
    warehouse = warehouse_of(
        ingestion_runs=[run(1, "SUCCESS", requested_date=yesterday), run(2, "FAILED")],
        feed_deliveries=sequence_deliveries(
            delivery("Board"), delivery("Monthlyprice")
        ),
    )
    file_snapshots = []
    for delivery_id in (1, 2):
        requests_df = warehouse.read(DELIVERIES).filter(f"delivery_id = {delivery_id}")
        claimed_df = bookkeeping.claim_runs(warehouse, requests_df, NOW)
        assert_same_rows(claimed_df.drop("claimed"), warehouse.read(LEDGER))
        file_snapshots.append(
            get_partition_files(warehouse.read(LEDGER), f"requested_date={yesterday}")
        )
    assert file_snapshots[0] == file_snapshots[1] != set()
    assert sorted(collect_rows(warehouse.read(LEDGER).select("run_id"))) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_replay_does_not_rewrite_resolved_partition(warehouse_of):
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        rejected_ingestion_rows=[
            entry(1, "Monthlyprice", make_price_row(1)),
            entry(2, "Monthlyprice", make_price_row(2)),
        ],
    )
    file_snapshots = []
    for _ in range(2):
        replayed_df = queue.replay_queue(warehouse, NOW)
        assert_same_rows(replayed_df.drop("outcome"), warehouse.read(QUEUE))
        file_snapshots.append(
            get_partition_files(warehouse.read(QUEUE), "resolved=true")
        )
    assert file_snapshots[0] == file_snapshots[1] != set()
    assert_same_rows(
        replayed_df.select("reject_id", "resolved", "retry_count"),
        [(1, True, 0), (2, False, 2)],
    )


def test_merge_into_bucketed_table_shuffles_only_changed_rows(
    spark, warehouse_of, as_if_huge, unadapted
):
    warehouse = warehouse_of(
        feed_registry=[feed | {"buckets": NUM_BUCKETS} for feed in FEEDS],
        monthlyprice=[make_price_row(fincode, close=1.0) for fincode in range(1_000)],
    )
    maintenance.compact(warehouse, PRICES)
    spec = warehouse.registry.tables[PRICES]
    target_df = Warehouse(spark, warehouse.root).read(PRICES)
    changes_df = spark.createDataFrame(
        [make_price_row(7, close=2.0), make_price_row(8, "D")], spec.schema
    )
    changes_df = changes_df.selectExpr(
        "*", "1 AS batch", "0 AS row_seq", "array_repeat(true, 11) AS supplied"
    )

    split = SplitTable(target_df, changes_df, spec, change_rows=2)
    merged_df = split.rejoin(merge_changes(split.touched, changes_df, spec))
    assert 0 < count_shuffled_rows(merged_df.repartition(NUM_BUCKETS, *spec.key)) < 10
    with warehouse.release() as release:
        written_df = release.replace_keyed(spec, merged_df)
    assert len(written_df.inputFiles()) == NUM_BUCKETS
    assert collect_rows(written_df.selectExpr("count(*)", "sum(close)")) == [
        (999, 1_000)
    ]
    assert not spark.catalog.listTables()


def test_bulk_changes_on_bucketed_table_match_reference_sql(bucketed, odd_dir):
    changes_df = bucketed.read("price_changes", INPUT_SCHEMAS["price_changes"])
    merged_df = BulkChanges(bucketed, PRICES, changes_df).apply(NOW)
    assert_same_rows(merged_df, run_sql(odd_dir, load_query_sql("apply_changes"))[1])


def test_load_into_bucketed_tables_matches_reference_model(bucketed, odd_dir):
    store = Store(odd_dir)
    outcomes = runs.load_day(bucketed, "30032024", now=NOW)
    assert_same_rows(
        outcomes.select("delivery_id", "feed_name", "status", *ROW_COUNT_COLUMNS),
        expected.daily_load(store),
    )
    for table in store.tables:
        assert_same_rows(bucketed.read(table), store.rows(table))
        assert len(bucketed.read(table).inputFiles()) <= NUM_BUCKETS
