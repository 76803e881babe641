"""Command-line interface with one subcommand per job, for use by an operator or a workflow scheduler."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedweir.functions.dates import trailing_dates, parse_request_date, utc_now
from feedweir.operators import ledger, quarantine, reports, timetable
from feedweir.plans import archive, intake, maintenance, monitoring, queue, runs, tables
from feedweir.plans.bulk import BulkChanges
from feedweir.presets import COMPANY_FEEDS
from feedweir.queries.catalog import QUERIES, describe_queries, run_query
from feedweir.registry import UnknownName, read_feeds, with_declared_columns
from feedweir.schemas import (
    CONTROL_TABLES,
    DELIVERIES,
    LEDGER,
    QUEUE,
    REGISTRY,
    LATEST_REPLAY,
    ROW_COUNT_COLUMNS,
    SCHEMAS,
    SUMMARY,
)
from feedweir.session import build_session
from feedweir.settings import BACKFILL_DAYS, DEFAULTS, Settings
from feedweir.sources.fetch import HttpSource
from feedweir.sources.warehouse import Warehouse
from feedweir.streaming.deliveries import run_scheduler
from feedweir.streaming.runner import StreamJob


class Refusal(Exception):
    """Raised when a command could cause unintended data loss."""


@dataclass(frozen=True)
class Commands:
    """Subcommand handlers. Each public method is a subcommand and returns a DataFrame to display, or None."""

    warehouse: Warehouse
    settings: Settings
    args: argparse.Namespace

    def register(self) -> None:
        """Register the standard company-data feeds, or the feeds in a JSON list of registry rows."""
        feeds = COMPANY_FEEDS
        if self.args.registry:
            reader = self.warehouse.spark.read
            feeds = read_feeds(
                reader.json(
                    self.args.registry,
                    SCHEMAS[REGISTRY],
                    multiLine=True,
                    mode="FAILFAST",
                )
            )
        if self.args.columns:
            feeds = with_declared_columns(
                feeds, json.loads(self.args.columns.read_text())
            )
        maintenance.register(self.warehouse, feeds)

    def migrate(self) -> DataFrame:
        """Create missing control tables and upgrade old queue entries."""
        maintenance.migrate(self.warehouse)
        return self.counts()

    def load(self) -> DataFrame:
        """Load one day's deliveries, parent tables first."""
        args = self.args
        self._take_in([self._day], feeds=args.feeds, force=args.force)
        if args.landing:
            intake.ingest_landing_files(
                self.warehouse, args.landing, self._day, self._now
            )
        outcomes = runs.load_day(
            self.warehouse,
            args.date,
            feeds=args.feeds,
            force=args.force,
            now=args.now,
            settings=self.settings,
        )
        return _summarize_by_status(outcomes)

    def backfill(self) -> DataFrame:
        """Backfill a range of days ending on the given date, oldest first."""
        self._take_in(
            trailing_dates(self._day, self.args.days), context=ledger.BACKFILL_CONTEXT
        )
        report = runs.backfill(
            self.warehouse,
            self._day,
            day_count=self.args.days,
            now=self.args.now,
            settings=self.settings,
        )
        return report.orderBy("requested_date", "table_name")

    def cycle(self) -> DataFrame:
        """Load one feed group for one timetable window, then replay the queue."""
        args = self.args
        scope = {"context": args.context, "window": args.window}
        self._take_in(
            [self._day], feeds=self.warehouse.registry.group(args.group), **scope
        )
        return runs.run_cycle(
            self.warehouse,
            args.date,
            feed_group=args.group,
            now=args.now,
            settings=self.settings,
            **scope,
        )

    def resume(self) -> DataFrame:
        """Retry open or failed runs, using a new response from the source or else the last one received."""
        if self.args.source:
            self._fetch(intake.build_retry_requests(self.warehouse))
        return _summarize_by_status(
            runs.resume_unfinished(
                self.warehouse, now=self.args.now, settings=self.settings
            )
        )

    def stream(self) -> None:
        """Stream deliveries from a directory of Parquet files and load them window by window."""
        reader = self.warehouse.spark.readStream.schema(SCHEMAS[DELIVERIES])
        deliveries = reader.option("maxBytesPerTrigger", self.args.batch_bytes).parquet(
            self.args.path
        )
        job = StreamJob(self.warehouse, "scheduler", self.args.every)
        run_scheduler(
            job, deliveries, self.args.now, self.settings, purge=True
        ).awaitTermination()

    def merge(self) -> DataFrame:
        """Merge bulk change batches from Parquet files into a table."""
        BulkChanges(
            self.warehouse,
            self.args.table,
            self.warehouse.spark.read.parquet(self.args.path),
        ).apply(self._now)
        return self.counts()

    def replay(self) -> DataFrame:
        """Retry the quarantined rows once."""
        queue.replay_queue(self.warehouse, self._now, settings=self.settings)
        return self.warehouse.read(LATEST_REPLAY)

    def rebuild(self) -> DataFrame:
        """Rebuild a table from the raw archive."""
        table = self.warehouse.registry.table(self.args.table).name
        if not self.args.force and not self.warehouse.read(table).isEmpty():
            raise Refusal(
                f"{table} has rows, and the archive may no longer hold them all; --force replaces it anyway"
            )
        tables.rebuild_table(self.warehouse, table, self._now, self.settings)
        return self.counts()

    def cleanup(self) -> None:
        """Purge archived payloads that are past their retention period."""
        print(
            f"{archive.purge_archive(self.warehouse, self._now, self.settings)} payloads purged"
        )

    def compact(self) -> None:
        """Compact a table that has many small files."""
        maintenance.compact(self.warehouse, self.args.table)

    def bucket(self) -> None:
        """Bucket a large table by its key so that merges do not shuffle it."""
        maintenance.set_table_layout(
            self.warehouse, self.args.table, buckets=self.args.buckets
        )

    def partition(self) -> None:
        """Repartition a table. A merge rewrites only the affected partitions."""
        args = self.args
        maintenance.set_table_layout(
            self.warehouse,
            args.table,
            buckets=None,
            partitions=args.partitions,
            partition_by=args.by,
        )

    def superseded(self) -> None:
        """List the directories that are no longer referenced by any table."""
        for directory in self.warehouse.superseded_folders():
            print(directory)

    def health(self) -> None:
        """Print the health check as JSON. Exit with status 1 if a check cannot run."""
        report = monitoring.check_health(
            self.warehouse, self._day, self.settings
        ).first()
        print(json.dumps(report.asDict(), default=str))
        if report.overall_status != "healthy":
            raise SystemExit(1)

    def diagnostics(self) -> DataFrame:
        """Show status counts, recent failures, integrity warnings and the day's missing feeds."""
        report = reports.diagnostics(
            self.warehouse.read(LEDGER), self.warehouse.registry, self._day
        )
        return report.orderBy("section", "position")

    def summary(self) -> DataFrame:
        """Show the daily summary, newest first."""
        return reports.rank_by_date_desc(self.warehouse.read(SUMMARY))

    def pending(self) -> DataFrame:
        """Show unresolved quarantined rows."""
        return quarantine.get_pending_entries(
            self.warehouse.read(QUEUE), self._day, self.settings.max_retries
        )

    def counts(self) -> DataFrame:
        """Show the row count of every table."""
        table_names = (*self.warehouse.registry.tables, *CONTROL_TABLES)
        return reports.count_table_rows(
            {name: self.warehouse.read(name) for name in table_names}
        )

    def query(self) -> DataFrame | None:
        """Run a report, audit or dry-run load without changing the warehouse. List the queries if no name is given."""
        if self.args.name is None:
            print(describe_queries())
            return None
        return run_query(
            self.warehouse.spark,
            self.args.name,
            self.warehouse.data_dir,
            self._day,
            self._now,
        )

    @property
    def _day(self) -> date:
        return runs.requested_day(self.args.date, self.settings)

    @property
    def _now(self) -> datetime:
        return self.args.now or utc_now()

    def _take_in(self, days: Sequence[date], **scope: object) -> None:
        if self.args.source:
            self._fetch(
                intake.build_due_requests(
                    self.warehouse, days, settings=self.settings, **scope
                )
            )

    def _fetch(self, requests: DataFrame) -> None:
        source = HttpSource(**json.loads(self.args.source.read_text()))
        intake.fetch_deliveries(
            self.warehouse, requests, source, self._now, settings=self.settings
        )


def _summarize_by_status(outcomes: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS)
    return (
        outcomes.groupBy("status")
        .agg(count("*").alias("runs"), *totals)
        .orderBy("status")
    )


def _request_date(text: str) -> str:
    try:
        parse_request_date(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text} is not a date written as ddMMyyyy"
        ) from None
    return text


_ARGUMENTS = {
    "path": {"help": "a file or folder that Spark can read"},
    "table": {"help": "a table name in lower case"},
    "registry": {"nargs": "?", "help": "a JSON file that Spark can read"},
    "buckets": {
        "type": int,
        "help": "how many buckets; aim at a few hundred megabytes each",
    },
    "partitions": {"type": int, "help": "how many partitions"},
    "--by": {
        "help": "the key column that deals out the rows; by default the period, or else the whole key"
    },
    "group": {"help": "a feed group of the registry"},
    "window": {"help": "the window's label, such as eod_primary"},
    "name": {
        "nargs": "?",
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "the query to run",
    },
    "--columns": {
        "type": Path,
        "help": 'a JSON file like {"board": "fincode bigint, dirname varchar(100), ..."}',
    },
    "--output": {"help": "write the whole result as Parquet into this new folder"},
    "--context": {
        "default": timetable.SCHEDULER_CONTEXT,
        "help": "the caller's name in the ledger",
    },
    "--date": {
        "type": _request_date,
        "help": "the day as ddMMyyyy; by default the configured day, else today",
    },
    "--days": {"type": int, "default": BACKFILL_DAYS, "help": "how many days to load"},
    "--feeds": {"nargs": "+", "help": "load only these feeds"},
    "--force": {
        "action": "store_true",
        "help": "run even if the scope is done, or the table has rows",
    },
    "--source": {
        "type": Path,
        "help": "first fetch from the API that this JSON file describes",
    },
    "--landing": {"help": "first take in the payload files of this folder"},
    "--every": {
        "help": 'keep running and look for files at this interval, such as "5 minutes"'
    },
    "--batch-bytes": {
        "type": int,
        "default": 2**34,
        "help": "work off a backlog in micro-batches of this size",
    },
}

_SUBCOMMANDS = {
    Commands.register: ["registry", "--columns"],
    Commands.migrate: [],
    Commands.load: ["--date", "--feeds", "--force", "--source", "--landing"],
    Commands.backfill: ["--date", "--days", "--source"],
    Commands.cycle: ["group", "window", "--context", "--date", "--source"],
    Commands.resume: ["--source"],
    Commands.stream: ["path", "--every", "--batch-bytes"],
    Commands.merge: ["table", "path"],
    Commands.replay: [],
    Commands.rebuild: ["table", "--force"],
    Commands.cleanup: [],
    Commands.compact: ["table"],
    Commands.bucket: ["table", "buckets"],
    Commands.partition: ["table", "partitions", "--by"],
    Commands.superseded: [],
    Commands.health: ["--date"],
    Commands.diagnostics: ["--date", "--output"],
    Commands.summary: ["--output"],
    Commands.pending: ["--date", "--output"],
    Commands.counts: [],
    Commands.query: ["name", "--date", "--output"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedweir", description="Keep keyed tables current from change feeds."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--seed",
        help="a folder of <table>.parquet inputs that the tables start from; needed once",
    )
    parser.add_argument("--settings", type=Path, help="a JSON file of settings")
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the UTC time to record instead of the clock's",
    )
    parser.add_argument(
        "--show", type=int, default=200, help="how many rows of a report to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, arguments in _SUBCOMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedweir").setLevel(logging.INFO)
    settings = (
        Settings.from_json(args.settings.read_text()) if args.settings else DEFAULTS
    )
    try:
        report = args.command(
            Commands(
                Warehouse(build_session(), args.warehouse, args.seed), settings, args
            )
        )
    except (Refusal, UnknownName, FileNotFoundError) as exc:
        parser.error(str(exc))
    if report is not None and getattr(args, "output", None):
        report.write.parquet(args.output)
    elif report is not None:
        report.show(args.show, truncate=80)
    return 0
