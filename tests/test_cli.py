"""End-to-end CLI tests covering warehouse setup and loading. The payloads are synthetic."""

from __future__ import annotations

import json

import pytest

from feedweir import Warehouse
from feedweir.cli import main
from feedweir.operators.joins import union_all
from feedweir.presets import COMPANY_FEEDS
from feedweir.schemas import ARCHIVE, DELIVERIES, QUEUE
from tests.support import assert_same_rows, collect_rows
from tests.worlds import (
    FEEDS,
    append_parquet_file,
    make_body,
    make_company_rows,
    delivery,
    sequence_deliveries,
    make_price_row,
)


def test_register_migrate_load_and_inspect(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    seed = str(tmp_path / "seed")

    def run_cli(*arguments) -> str:
        assert main(["--warehouse", root, *map(str, arguments)]) == 0
        return capsys.readouterr().out

    append_parquet_file(seed, "monthlyprice", [make_price_row(5, close=1.0)])
    feeds = [
        FEEDS[1],
        FEEDS[3],
        {name: value for name, value in FEEDS[6].items() if name != "table_columns"},
    ]
    (tmp_path / "feeds.json").write_text(json.dumps(feeds))
    window_dir = tmp_path / "landing" / "manual" / "daily"
    window_dir.mkdir(parents=True)
    (window_dir / "Company_master.txt").write_text(make_body(*make_company_rows(1)))
    (window_dir / "monthlyprice.txt").write_text(
        make_body(make_price_row(1, close="2.5"), make_price_row(2))
    )

    run_cli("--seed", seed, "register", tmp_path / "feeds.json")
    with pytest.raises(SystemExit):
        run_cli("health")
    run_cli("migrate")
    run_cli("bucket", "monthlyprice", 2)
    assert "SUCCESS" in run_cli(
        "load", "--date", "30032024", "--landing", tmp_path / "landing"
    )
    assert_same_rows(
        Warehouse(spark, root).read("monthlyprice").select("fincode", "close"),
        [(1, 2.5), (5, 1.0)],
    )

    health = json.loads(run_cli("health", "--date", "30032024"))
    assert (
        health["feeds_success"],
        health["unresolved_rows"],
        health["archive_rows"],
    ) == (2, 1, 2)
    assert "Finance_bs" in run_cli("diagnostics", "--date", "30032024")
    assert "Missing fincode in company_master" in run_cli("pending")
    assert "2024-03-30" in run_cli("summary")
    run_cli("pending", "--output", tmp_path / "pending")
    assert spark.read.parquet(str(tmp_path / "pending")).count() == 1
    run_cli("partition", "monthlyprice", 99, "--by", "fincode")
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in Warehouse(spark, root).read("monthlyprice").inputFiles()
            }
        )
        == 2
    )

    assert "missing_parents" in run_cli("query")
    run_cli("query", "advance_retry_state", "--output", tmp_path / "trial")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "trial")).select("outcome", "retry_count")
    ) == [("pending", 1)]
    assert collect_rows(Warehouse(spark, root).read(QUEUE).select("retry_count")) == [
        (0,)
    ]
    assert "2024-03-29" not in run_cli("query", "missing_feeds", "--date", "02032024")

    assert run_cli("--now", "2999-01-01", "cleanup") == "2 payloads purged\n"
    assert "raw_api_payloads" in run_cli("superseded")


def test_registering_standard_feeds_preserves_seed_columns_and_length_limits(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        assert main(["--warehouse", str(tmp_path), "--seed", data_dir, "register"]) == 0
        registered_feeds = Warehouse(spark, str(tmp_path)).registry.feeds
        assert registered_feeds == Warehouse.copy_of(spark, data_dir).registry.feeds
    assert any(
        column.max_length for spec in registered_feeds for column in spec.columns
    )


def test_all_standard_feeds_load_into_empty_warehouse(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    with pytest.raises(SystemExit):
        main([*warehouse_args, "register"])
    assert "the columns of company_master are not known" in capsys.readouterr().err

    window_dir = tmp_path / "landing" / "manual" / "daily"
    schemas = {}
    window_dir.mkdir(parents=True)
    for spec in COMPANY_FEEDS:
        schemas[spec.name] = (
            "".join(f"{name} int, " for name in spec.key)
            + "Note varchar(2), flag varchar(1)"
        )
        (window_dir / f"{spec.feed_name}.txt").write_text(
            make_body(dict.fromkeys(spec.key, 1) | {"note": "ok", "flag": "A"})
        )
    (tmp_path / "columns.json").write_text(json.dumps(schemas))
    main([*warehouse_args, "register", "--columns", str(tmp_path / "columns.json")])
    main(
        [
            *warehouse_args,
            "load",
            "--date",
            "30032024",
            "--landing",
            str(tmp_path / "landing"),
        ]
    )

    warehouse = Warehouse(spark, warehouse_args[1])
    assert {spec.columns[-2].max_length for spec in warehouse.registry.feeds} == {2}
    assert collect_rows(
        union_all(warehouse.stored_tables().values()).select("note")
    ) == [("ok",)] * len(COMPANY_FEEDS)


def test_stream_and_landing_deliveries_with_same_id_both_load_and_expire(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    window_dir = tmp_path / "landing" / "manual" / "daily"
    window_dir.mkdir(parents=True)
    (window_dir / "Company_master.txt").write_text(make_body(*make_company_rows(2)))

    def run_cli(now, *arguments):
        main(
            [
                "--warehouse",
                warehouse.root,
                "--seed",
                str(tmp_path / "seed"),
                "--now",
                now,
                *map(str, arguments),
            ]
        )
        warehouse.refresh()

    def stream_deliveries(now, *deliveries):
        append_parquet_file(tmp_path, DELIVERIES, list(deliveries))
        run_cli(now, "stream", tmp_path / f"{DELIVERIES}.parquet", "--batch-bytes", 1)

    stream_deliveries(
        "2024-03-30",
        *sequence_deliveries(delivery("Company_master", *make_company_rows(1))),
    )
    run_cli(
        "2024-03-30", "load", "--date", "30032024", "--landing", tmp_path / "landing"
    )
    assert sorted(collect_rows(warehouse.owner_keys())) == [(1,), (2,)]
    assert collect_rows(warehouse.read(ARCHIVE).select("delivery_id")) == [(1,), (1,)]

    stream_deliveries("2024-04-30")
    assert warehouse.read(ARCHIVE).isEmpty() and collect_rows(
        warehouse.read(DELIVERIES).select("body")
    ) == [(None,)]


def test_query_reads_seed_before_first_publish(spark, data_dir, tmp_path):
    output = str(tmp_path / "report")
    main(
        [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--seed",
            data_dir,
            "query",
            "run_history",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 10


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("load --date 2024-03-30", "ddMMyyyy"),
        ("load --feeds Bord", "no feed named bord"),
        ("cycle evening eod_primary", "no feed is in the group evening"),
        ("rebuild finance_bs", "no stored table named finance_bs"),
        ("rebuild board", "--force replaces it anyway"),
        ("--seed /no/such/folder counts", "does not exist"),
    ],
)
def test_invalid_arguments_report_error_without_writing(
    spark, data_dir, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(
            [
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--seed",
                data_dir,
                *arguments.split(),
            ]
        )
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "warehouse").exists()
