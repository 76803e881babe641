"""Tests for fetching, landing directories and table storage. The URL, token and responses are synthetic."""

from __future__ import annotations

import io
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from feedweir import Registry, Warehouse
from feedweir.plans import intake
from feedweir.schemas import DELIVERIES
from feedweir.sources.fetch import TIMEOUT_STATUS, HttpSource, Response
from feedweir.sources.landing import find_feed_files, land_payloads
from feedweir.sources.scratch import Scratch, get_scratch_dir
from tests.support import assert_same_rows, collect_rows
from tests.worlds import (
    FEEDS,
    NOW,
    TODAY,
    make_company_rows,
    delivery,
    sequence_deliveries,
    run,
)


def test_http_source_sends_feed_and_date_and_converts_errors_to_responses():
    calls = []

    def fake_opener(url, timeout):
        calls.append((url, timeout))
        if len(calls) == 1:
            raise HTTPError(url, 503, "busy", None, None)
        if len(calls) == 2:
            raise TimeoutError
        response = io.BytesIO('\ufeff{"a":"é"}'.encode())
        response.status = 200
        return response

    source = HttpSource(
        "https://feeds.example/raw", {"token": "made up"}, opener=fake_opener
    )
    responses = [
        source({"feed_name": "Board", "date_text": "30032024"}, attempt)
        for attempt in range(3)
    ]
    assert responses == [
        Response(503),
        Response(TIMEOUT_STATUS),
        Response(200, '{"a":"é"}'),
    ]
    assert calls[0] == (
        "https://feeds.example/raw?filename=Board&date=30032024&token=made+up",
        60,
    )
    assert "made up" not in repr(source)


def test_due_feeds_are_fetched_with_retries_and_failures_are_isolated(
    warehouse_of, tmp_path
):
    backoff_log_path = tmp_path / "waits"

    def fake_source(request, attempt):
        if request["feed_name"] == "Complistings":
            raise ValueError("a message that must not be stored")
        is_unavailable = request["feed_name"] == "Monthlyprice" or attempt == 0
        return (503, None) if is_unavailable else (200, request["date_text"])

    def record_backoff(seconds):
        with backoff_log_path.open("a") as log:
            log.write(str(seconds))

    warehouse = warehouse_of(
        ingestion_runs=[run(1, "EMPTY", "Board", execution_context="manual")]
    )
    feeds = ["board", "Company_master", "Complistings", "Monthlyprice"]
    intake.fetch_deliveries(
        warehouse,
        intake.build_due_requests(warehouse, [TODAY], feeds=feeds),
        fake_source,
        NOW,
        pause=record_backoff,
    )
    deliveries_df = warehouse.read(DELIVERIES).select(
        "delivery_id", "feed_name", "faults", "http_status", "body"
    )
    assert sorted(collect_rows(deliveries_df)) == [
        (1, "Company_master", [503], 200, "30032024"),
        (2, "Complistings", [], None, None),
        (3, "Monthlyprice", [503, 503, 503], None, None),
    ]
    assert sorted(backoff_log_path.read_text()) == ["2", "2", "5"]
    assert intake.build_due_requests(warehouse, [TODAY], force=True).count() == len(
        FEEDS
    )
    with pytest.raises(ValueError, match="bord"):
        intake.build_due_requests(warehouse, [TODAY], feeds=["Bord"])


def test_landed_payloads_round_trip_with_arbitrary_directory_names(
    warehouse_of, tmp_path
):
    bodies = {
        "plain": '{"Table":\n[{"é": 1},\r\n{}]}',
        "../up": "",
        "": "{}",
        "_a:b%2F*": "[1]",
        ".": "null",
    }
    warehouse = warehouse_of(
        feed_deliveries=sequence_deliveries(
            delivery("Board", body="overwritten", execution_context="plain"),
            *(
                delivery("Board", body=body, execution_context=context)
                for context, body in bodies.items()
            ),
            delivery("board", body="second choice", execution_context="plain"),
            delivery("monthlyprice", body="{}", execution_context="plain"),
            delivery("BOARD", body="{}", execution_context="shouting"),
            delivery("Board", body=None, execution_context="silent"),
        )
    )
    landing_dir = str(tmp_path / "landing 100%")
    assert land_payloads(warehouse.read(DELIVERIES), landing_dir) == 8
    assert not (tmp_path / "up").exists()

    report = (
        intake.build_landing_report(warehouse, landing_dir)
        .drop("execution_window")
        .collect()
    )
    assert len(report) == 6 * len(FEEDS)
    assert {tuple(row[2:]) for row in report if row.http_status != 200} == {
        (404, None, None, None, None)
    }
    assert_same_rows(
        (row for row in report if row.http_status == 200),
        [
            ("plain", "Board", 200, "Board.txt", 27, "rows", 2),
            ("plain", "Monthlyprice", 200, "monthlyprice.txt", 2, "empty", 0),
            ("../up", "Board", 200, "Board.txt", 0, "broken", 0),
            ("", "Board", 200, "Board.txt", 2, "empty", 0),
            ("_a:b%2F*", "Board", 200, "Board.txt", 3, "malformed", 0),
            (".", "Board", 200, "Board.txt", 4, "empty", 0),
        ],
    )
    ingested_df = intake.ingest_landing_files(
        warehouse, f"file://{landing_dir}", TODAY, NOW
    ).filter("feed_name = 'Board'")
    assert dict(collect_rows(ingested_df.select("execution_context", "body"))) == bodies
    assert intake.build_landing_report(warehouse, str(tmp_path / "nowhere")).isEmpty()


@pytest.fixture
def odd_landing(tmp_path) -> str:
    """Create synthetic landing files: one is deliberately invalid UTF-8, and two URL-decode to the same name."""
    contents = {
        "twice/daily/Board.txt": b'{"Table":[{"a":1}]}',
        "twice/daily/%42oard.txt": b'{"Table":[{"a":1}]}',
        "binary/daily/board.txt": b"\xff\xfe",
        "stray/daily/notes.txt": b"{}",
    }
    for name, content in contents.items():
        file = tmp_path / "landing" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    (tmp_path / "landing/empty/daily").mkdir(parents=True)
    return str(tmp_path / "landing")


def test_landing_report_lists_each_feed_once_per_non_empty_directory(
    warehouse_of, odd_landing
):
    matched_files = {
        ("twice", "Board"): (200, "Board.txt", 19, "rows", 1),
        ("binary", "Board"): (200, "board.txt", 2, "broken", 0),
    }
    expected = [
        (
            context,
            "daily",
            feed,
            *matched_files.get((context, feed), (404, None, None, None, None)),
        )
        for context in ("twice", "binary", "stray")
        for feed in (feed_config["feed_name"] for feed_config in FEEDS)
    ]
    assert_same_rows(intake.build_landing_report(warehouse_of(), odd_landing), expected)


def test_feed_registered_twice_is_reported_twice(spark, warehouse_of, odd_landing):
    registry = warehouse_of().registry
    baseline = collect_rows(find_feed_files(spark, odd_landing, registry).drop("path"))
    assert_same_rows(
        find_feed_files(spark, odd_landing, Registry(registry.feeds * 2)).drop("path"),
        baseline * 2,
    )


def test_landing_report_lists_files_once_and_parses_only_matches(
    warehouse_of, odd_landing, monkeypatch
):
    original_with_shape = intake.with_shape
    parsed_counts = []

    def spy_with_shape(payloads):
        parsed_counts.append(payloads.count())
        return original_with_shape(payloads)

    monkeypatch.setattr(intake, "with_shape", spy_with_shape)
    report_df = intake.build_landing_report(warehouse_of(), odd_landing)
    assert parsed_counts == [2]
    Path(odd_landing, "stray/daily/Board.txt").write_text("{}")
    assert dict(collect_rows(report_df.groupBy("http_status").count())) == {
        200: 2,
        404: 3 * len(FEEDS) - 2,
    }


def test_multi_table_release_is_atomic(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of(company_master=make_company_rows(1))
    new_company_df = warehouse.read("company_master").replace(1, 2, "fincode")
    with pytest.raises(ZeroDivisionError), warehouse.release() as release:
        release.replace("company_master", new_company_df)
        release.append("notes", spark.range(1))
        raise ZeroDivisionError
    reader = Warehouse(spark, warehouse.root, str(tmp_path / "seed"))
    assert collect_rows(reader.owner_keys()) == [(1,)] and not reader.exists("notes")

    with warehouse.release() as release:
        release.append("company_master", new_company_df)
        release.append("notes", spark.range(1))
        release.append("notes", spark.range(2))
    reader.refresh()
    assert (
        sorted(collect_rows(reader.owner_keys())) == [(1,), (2,)]
        and reader.read("notes").count() == 3
    )
    assert sorted(
        Path(folder).parent.name for folder in reader.superseded_folders()
    ) == ["company_master", "notes"]


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (Warehouse(spark, str(tmp_path)) for _ in range(2))
    with first_writer.release() as release:
        release.replace("notes", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.release() as release:
        release.replace("notes", spark.range(2))
    assert Warehouse(spark, str(tmp_path)).read("notes").count() == 1


def test_concurrent_releases_must_write_different_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.release() as outer, warehouse.release() as inner:
        outer.replace("notes", spark.range(1))
        inner.replace("other", spark.range(2))
    with pytest.raises(
        RuntimeError, match="notes"
    ), warehouse.release() as outer, warehouse.release() as inner:
        outer.append("notes", spark.range(5))
        inner.append("notes", spark.range(3))
    reader = Warehouse(spark, str(tmp_path))
    assert (reader.read("notes").count(), reader.read("other").count()) == (4, 2)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_scratch_dir_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
