"""Tests that the smaller jobs write the expected output and are safe to rerun."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from feedweir import ColumnSpec, ForeignKey, Registry, Settings, TableSpec, Warehouse
from feedweir.plans import archive, bookkeeping, maintenance, monitoring, queue, tables
from feedweir.plans.bulk import BulkChanges, write_routed_changes
from feedweir.schemas import (
    ALERTS,
    ARCHIVE,
    CONTROL_TABLES,
    DELIVERIES,
    LEDGER,
    QUEUE,
    REFUSED_PAYLOADS,
    LATEST_REPLAY,
)
from tests.support import assert_same_rows, collect_rows
from tests.worlds import (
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


def test_bulk_changes_quarantine_orphans_once_and_report_rejected_batches(warehouse_of):
    rows = [
        (1, make_price_row(1, close=2.0)),
        (1, make_price_row(9, close=float("nan"))),
        (2, make_price_row(9, " a", close=float("nan"))),
    ]
    rows += [(3, make_price_row(1, close=3.0)), (3, make_price_row(8, month=None))]
    metadata = {"requested_date": TODAY, "received_at": NOW, "sent_fields": ["close"]}
    bulk_rows = [
        {"batch_id": batch_id, "row_seq": seq, **metadata, **row}
        for seq, (batch_id, row) in enumerate(rows)
    ]
    warehouse = warehouse_of(
        company_master=make_company_rows(1), price_changes=bulk_rows
    )
    changes = BulkChanges(
        warehouse,
        "monthlyprice",
        warehouse.read("price_changes", INPUT_SCHEMAS["price_changes"]),
    )

    assert collect_rows(changes.apply(NOW).select("fincode", "close")) == [(1, 2.0)]
    assert collect_rows(
        warehouse.read(REFUSED_PAYLOADS).select("origin", "origin_id")
    ) == [("batch", 3)]
    assert changes.park_orphans(NOW).isEmpty()
    (quarantined_row,) = warehouse.read(QUEUE).collect()
    assert (
        '"open":null' in quarantined_row.row_payload
        and len(quarantined_row.payload_hash) == 64
    )


def test_replay_applies_entries_in_order_and_rerun_leaves_table_unchanged(warehouse_of):
    warehouse = warehouse_of(
        company_master=make_company_rows(0),
        monthlyprice=[make_price_row(0, month=month, open=5.0) for month in (1, 2)],
        rejected_ingestion_rows=[
            entry(1, "Monthlyprice", make_price_row(0, "A", close=2)),
            entry(
                2,
                "Monthlyprice",
                make_price_row(0, "O", close=1, high=7),
                requested_date=TODAY - timedelta(days=1),
            ),
            entry(3, "monthlyprice", make_price_row("0", "O", month=2)),
            entry(4, "Monthlyprice", make_price_row(0, "d", month=2)),
            entry(5, "Monthlyprice", make_price_row(9), retry_count=3),
            entry(6, "Complistings", {"fincode": 0, "stk_id": 1}),
        ],
    )
    queue.replay_queue(warehouse, NOW, settings=Settings(replay=False))
    assert not warehouse.exists(LATEST_REPLAY)
    for _ in range(2):
        queue.replay_queue(warehouse, NOW, tables=["monthlyprice"])
        prices_df = warehouse.read("monthlyprice").select(
            "month", "open", "high", "close", "flag"
        )
        assert collect_rows(prices_df) == [(1, 5, 7, 2, "A")]
    unresolved_df = warehouse.read(QUEUE).filter("resolved IS NOT TRUE")
    assert_same_rows(
        unresolved_df.select("reject_id", "retry_count"), [(5, 5), (6, None)]
    )
    assert collect_rows(warehouse.read(ALERTS).select("origin_id", "title")) == [
        (5, "Max Retries Exceeded")
    ]


def test_wide_table_with_custom_keys_is_ingested_quarantined_and_replayed(
    spark, tmp_path
):
    flag_column = ColumnSpec("flag", "string", 1)
    value_columns = [ColumnSpec(f"figure_{n}", "double") for n in range(368)]
    customers = TableSpec(
        "Customers", ("code",), (ColumnSpec("code", "string"), flag_column)
    )
    columns = (ColumnSpec("buyer", "string"), *value_columns, flag_column)
    accounts = TableSpec(
        "Accounts",
        ("buyer",),
        columns,
        (ForeignKey("buyer", "customers"),),
        load_rank=1,
    )
    records = [
        {"Buyer": buyer, "Figure_367": "1.5", "Flag": "A"} for buyer in ("ab", "cd")
    ]
    append_parquet_file(
        tmp_path,
        DELIVERIES,
        sequence_deliveries(
            delivery("Accounts", *records), delivery("Accounts", {"Flag": "A"})
        ),
    )
    registry = Registry([customers, accounts], owner="customers")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path), registry)

    def add_customer(code):
        with warehouse.release() as release:
            release.append(
                "customers", spark.createDataFrame([(code, "A")], customers.schema)
            )

    add_customer("ab")
    assert (
        tables.ingest_table(
            warehouse, "accounts", warehouse.read(DELIVERIES), NOW
        ).count()
        == 1
    )
    rejected_df = warehouse.read(REFUSED_PAYLOADS).select("origin_id", "error_message")
    assert collect_rows(rejected_df) == [(2, "Missing primary key column: buyer")]
    add_customer("cd")
    queue.replay_queue(warehouse, NOW)
    assert_same_rows(
        warehouse.read("accounts").select("buyer", "figure_367"),
        [("ab", 1.5), ("cd", 1.5)],
    )


def test_archiving_is_idempotent_and_purge_rewrites_only_cutoff_partition(warehouse_of):
    cutoff = NOW - timedelta(days=14, hours=-12)
    timestamps = [
        cutoff - timedelta(days=3),
        cutoff - timedelta(microseconds=1),
        cutoff,
        cutoff + timedelta(days=1),
    ]
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            *(delivery("Board", received_at=ts) for ts in timestamps)
        ),
        raw_api_payloads=[
            {
                "payload_id": 1,
                "feed_name": "Board",
                "requested_date": TODAY,
                "payload": "{}",
            }
        ],
    )
    for settings, expected_count in (
        (Settings(archive=False), 1),
        (Settings(), 5),
        (Settings(), 5),
    ):
        archive.archive_deliveries(warehouse, warehouse.read(DELIVERIES), settings)
        ids = collect_rows(warehouse.read(ARCHIVE).select("payload_id"))
        assert len(set(ids)) == len(ids) == expected_count

    noon = NOW + timedelta(hours=12)
    recent_files = {
        file
        for file in warehouse.read(ARCHIVE).inputFiles()
        if "received_date=2024-03-18" in file
    }
    assert archive.purge_archive(warehouse, noon, Settings(cleanup=False)) == 0
    assert [archive.purge_archive(warehouse, noon) for _ in range(2)] == [2, 0]
    assert_same_rows(
        warehouse.read(ARCHIVE).select("received_at"),
        [(None,), (timestamps[2],), (timestamps[3],)],
    )
    assert recent_files and recent_files < set(warehouse.read(ARCHIVE).inputFiles())
    superseded = {Path(folder).name for folder in warehouse.superseded_folders()}
    assert {"received_date=2024-03-14", "received_date=2024-03-17"} <= superseded

    maintenance.compact(warehouse, ARCHIVE)
    assert warehouse.read(ARCHIVE).count() == 3


def test_rebuild_quarantines_orphans_once_and_reports_rejected_payloads(warehouse_of):
    bodies = [
        make_body(make_price_row(1), make_price_row(2)),
        make_body(make_price_row(1, "x")),
    ]
    metadata = {"feed_name": "Monthlyprice", "requested_date": TODAY}
    warehouse = warehouse_of(
        company_master=make_company_rows(1),
        raw_api_payloads=[
            metadata | {"payload_id": n, "payload": body}
            for n, body in enumerate(bodies)
        ],
    )
    assert collect_rows(
        tables.rebuild_table(warehouse, "monthlyprice", NOW).select("fincode")
    ) == [(1,)]
    rejected_df = warehouse.read(REFUSED_PAYLOADS).select(
        "origin", "origin_id", "error_message"
    )
    assert collect_rows(rejected_df) == [
        ("archive", 1, "Invalid FLAG values found. Only A/O/D allowed.")
    ]
    tables.rebuild_table(warehouse, "monthlyprice", NOW)
    assert collect_rows(
        warehouse.read(QUEUE).selectExpr("get_json_object(row_payload, '$.fincode')")
    ) == [("2",)]


def test_routing_partitions_by_route_and_preserves_input_columns(warehouse_of):
    rows = {
        "upsert": make_price_row(1, " a", close=2.0),
        "delete": make_price_row(1, "D"),
        "parked": make_price_row(2),
        "ignored": make_price_row(1, None),
    }
    bulk_rows = [
        {"batch_id": 1, "row_seq": n, "sent_fields": ["close"], **row}
        for n, row in enumerate(rows.values())
    ]
    warehouse = warehouse_of(
        company_master=make_company_rows(1), price_changes=bulk_rows
    )
    input_df = warehouse.read("price_changes", INPUT_SCHEMAS["price_changes"])
    routed_df = write_routed_changes(warehouse, input_df)
    assert sorted(collect_rows(routed_df)) == [
        (*row, route) for row, route in zip(collect_rows(input_df), rows, strict=True)
    ]
    assert {Path(file).parent.name for file in routed_df.inputFiles()} == {
        f"route={route}" for route in rows
    }


def test_corrupt_table_raises_cleanup_alert_and_fails_only_its_own_health_check(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(rejected_ingestion_rows=[entry(1, "Board", {})])
    baseline = monitoring.check_health(warehouse, TODAY).first()
    assert (
        baseline.overall_status,
        baseline.ingestion_status,
        baseline.feeds_failed,
    ) == ("healthy", "no_data", None)

    # This file is corrupt on purpose.
    (tmp_path / "seed" / f"{ARCHIVE}.parquet" / "part-9.parquet").write_text(
        "not Parquet at all"
    )
    report = monitoring.check_health(warehouse, TODAY).first()
    assert (report.overall_status, report.queue_status, report.archive_rows) == (
        "unhealthy",
        "warning",
        None,
    )
    assert archive.purge_archive(warehouse, NOW) == 0
    assert collect_rows(warehouse.read(ALERTS).select("title")) == [
        ("Cleanup Failure",)
    ]


def test_migration_creates_missing_control_tables_and_is_idempotent(spark, tmp_path):
    legacy_df = spark.createDataFrame(
        [(1, "Board", "{}")], "reject_id bigint, feed_name string, row_payload string"
    )
    legacy_df.write.parquet(str(tmp_path / f"{QUEUE}.parquet"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path))
    assert (
        monitoring.check_health(warehouse, TODAY).first().ingestion_status
        == "unhealthy"
    )
    for _ in range(2):
        maintenance.migrate(warehouse)
        assert all(map(warehouse.exists, CONTROL_TABLES))
        migrated_df = warehouse.read(QUEUE).selectExpr(
            "retry_count", "resolved", "length(payload_hash)"
        )
        assert collect_rows(migrated_df) == [(0, False, 64)]
    assert monitoring.check_health(warehouse, TODAY).first().overall_status == "healthy"


def test_register_rejects_unsupported_column_type(spark, tmp_path):
    columns = (
        ColumnSpec("fincode", "bigint"),
        ColumnSpec("listed", "boolean"),
        ColumnSpec("flag", "string"),
    )
    with pytest.raises(ValueError, match="boolean"):
        maintenance.register(
            Warehouse(spark, str(tmp_path)),
            [TableSpec("Company_master", ("fincode",), columns)],
        )


def test_refresh_summary_upserts_only_requested_dates(warehouse_of, tmp_path):
    days = [TODAY - timedelta(days=offset) for offset in range(3)]
    warehouse = warehouse_of(
        ingestion_runs=[run(n, "SUCCESS", requested_date=days[n]) for n in range(2)]
    )
    monitoring.rebuild_summary(warehouse)
    append_parquet_file(
        tmp_path / "seed",
        LEDGER,
        [run(10 + n, "EMPTY", requested_date=days[n]) for n in range(2)],
    )
    summary_df = monitoring.refresh_summary(warehouse, [days[0], days[2]])
    assert_same_rows(
        summary_df.select("summary_date", "feeds_success"),
        zip(days, (2, 1, 0), strict=True),
    )


def test_alerts_are_deduplicated_and_can_be_disabled(warehouse_of):
    warehouse = warehouse_of(ingestion_runs=[run(1, "FAILED", finished_at=None)])
    assert monitoring.derive_alerts(warehouse, Settings(alerts=False)).isEmpty()
    assert [monitoring.derive_alerts(warehouse).count() for _ in range(2)] == [1, 1]


def test_claim_runs_is_idempotent_with_one_run_per_scope(warehouse_of):
    shared_context = {"execution_context": "shared"}
    warehouse = warehouse_of(
        ingestion_runs=[
            run(1, "SUCCESS", **shared_context),
            run(2, "FAILED", error_message="kept", **shared_context),
            run(3, "EMPTY"),
        ],
        feed_deliveries=sequence_deliveries(
            delivery("Board", **shared_context),
            delivery("Board", execution_context="old_3"),
            delivery("Board"),
        ),
    )
    for _ in range(2):
        bookkeeping.claim_runs(warehouse, warehouse.read(DELIVERIES), NOW)
        assert_same_rows(
            warehouse.read(LEDGER).select(
                "execution_context", "status", "error_message", "finished_at"
            ),
            [
                ("shared", "STARTED", "kept", None),
                ("old_3", "EMPTY", None, datetime(2024, 3, 29, 0, 3)),
                ("manual_3", "STARTED", None, None),
            ],
        )
