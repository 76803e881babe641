"""In-memory reference model of the tables, ledger and queue. Deliveries and entries are processed sequentially."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from functools import cache

import pyarrow.parquet as pq

from tests.model.payloads import Feed, Payload, comparable, convert, parse

DONE_STATUSES = ("SUCCESS", "NO_CONTENT", "EMPTY", "SKIPPED_SAME_DATA")
COMPANIES = "company_master"
ZERO_COUNTS = (0, 0, 0, 0)


@cache
def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def scope_key(row):
    return (
        row["feed_name"],
        row["requested_date"],
        row["execution_context"],
        row["execution_window"],
    )


def arrival(delivery):
    return delivery["received_at"], delivery["delivery_id"]


def has_successful_response(delivery):
    return delivery["http_status"] == 200 and len(delivery["faults"]) < 3


class QueueEntry:
    """A retry queue entry. `values` holds its typed columns, and `change` holds them with the flag normalized."""

    def __init__(self, row, feed, order, values=None):
        self.row, self.feed, self.order = row, feed, order
        self.retry_count = row.get("retry_count") or 0
        self.resolved = bool(row.get("resolved"))
        if values is not None:
            self.values = values
            self.change = values
            self.fincode = values["fincode"]
            self.fits = True
            return
        record = parse(row["row_payload"])
        record = record if isinstance(record, dict) else {}
        raw_fincode = next(
            (value for name, value in record.items() if name.lower() == "fincode"), None
        )
        self.fincode = convert(raw_fincode, "bigint")[0]
        self.values = {}
        self.change = {}
        self.fits = False
        if feed and record:
            payload = Payload({"Table": [record]}, feed)
            self.values = payload.rows[0]
            self.change = payload.changes[0]
            self.fits = (
                COMPANIES in feed.parents
                and set(feed.key) <= set(self.values)
                and not payload.violations
            )

    @property
    def identity(self):
        values = (
            self.values.get(name) for name in (self.feed.types if self.feed else ())
        )
        values = tuple("NaN" if value != value else value for value in values)
        return self.row["feed_name"], self.row["requested_date"], values

    @property
    def is_candidate(self):
        return not self.resolved and self.retry_count < 5


class Store:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.all_feeds = {
            feed.name: feed for feed in map(Feed, read(data_dir, "feed_registry"))
        }
        self.feeds = {name: feed for name, feed in self.all_feeds.items() if feed.types}
        self.tables = {name: {} for name in self.feeds}
        self.children = Counter()
        for name, feed in self.feeds.items():
            for row in read(data_dir, name):
                self._put(feed, feed.key_of(row), dict(row))
        self.ledger = {
            scope_key(run): run["status"] for run in read(data_dir, "ingestion_runs")
        }
        self.queue = [
            QueueEntry(
                row,
                self.feed_of(row),
                (0, row["created_at"] or datetime.min, row["reject_id"]),
            )
            for row in read(data_dir, "rejected_ingestion_rows")
        ]
        self.identities = {entry.identity for entry in self.queue}
        self.last_good = {}
        self.archived = []
        self.deliveries = sorted(read(data_dir, "feed_deliveries"), key=arrival)

    def feed_of(self, row) -> Feed | None:
        return self.feeds.get(row["feed_name"].lower())

    def payload_of(self, delivery) -> Payload:
        return Payload(parse(delivery["body"]), self.feed_of(delivery))

    def data_deliveries(self, *tables):
        for delivery in self.deliveries:
            feed = self.feed_of(delivery)
            if (
                has_successful_response(delivery)
                and feed
                and (not tables or feed.name in tables)
            ):
                payload = self.payload_of(delivery)
                if payload.shape == "rows":
                    yield delivery, payload

    def has(self, table, key):
        return (key,) in self.tables[table]

    def _put(self, feed, key, row):
        """Upsert `row` under `key`, or delete the key if `row` is None."""
        table = self.tables[feed.name]
        row_count_delta = (row is not None) - (table.pop(key, None) is not None)
        if row is not None:
            table[key] = row
        for parent, column in feed.parents.items():
            self.children[
                parent, key[feed.key.index(column)], feed.name
            ] += row_count_delta

    def holders(self, parent, key):
        return {
            child: self.children[parent, key, child]
            for child in self.feeds
            if self.children[parent, key, child]
        }

    def is_orphan(self, feed, row):
        return COMPANIES in feed.parents and not self.has(COMPANIES, row.get("fincode"))

    def names_unknown_parent(self, feed, row):
        refs = (
            (parent, row.get(column))
            for parent, column in feed.parents.items()
            if parent != COMPANIES
        )
        return row.get("flag") in ("A", "O") and any(
            key is not None and not self.has(parent, key) for parent, key in refs
        )

    def judge(self, delivery):
        """Classify a delivery against the current table state and return (status, failed step, payload)."""
        feed = self.feed_of(delivery)
        http_status = delivery["http_status"]
        if not feed:
            return "TABLE_NOT_FOUND", None, None
        if len(delivery["faults"]) >= 3 or http_status not in (200, 204, 403, 404):
            return "FAILED", "fetch", None
        if http_status != 200:
            return "NO_CONTENT" if http_status == 204 else "API_ERROR", None, None
        payload = self.payload_of(delivery)
        if payload.shape == "broken":
            return "FAILED", "parse", None
        content = [comparable(payload.value)]
        if self.last_good.get(delivery["feed_name"]) == content:
            return "SKIPPED_SAME_DATA", None, None
        self.archived.append(delivery)
        if payload.shape != "rows":
            return (
                ("EMPTY", None, None)
                if payload.shape == "empty"
                else ("FAILED", "shape", None)
            )
        if not payload.is_valid:
            return "FAILED", "validation" if payload.findings[0] else "constraint", None
        for row in payload.rows:
            delete_blocked = row["flag"] == "D" and self.holders(
                feed.name, feed.key_of(row)[0]
            )
            if delete_blocked or (
                self.names_unknown_parent(feed, row) and not self.is_orphan(feed, row)
            ):
                return "FAILED", "reference", None
        self.last_good[delivery["feed_name"]] = content
        return "SUCCESS", None, payload

    def merge(self, feed, changes, origin=None):
        """Merge one batch and return its (received, upserted, deleted, rejected) row counts.

        If `origin` is given, orphan rows are queued under its feed and date.
        """
        orphans = [row for row in changes if self.is_orphan(feed, row)]
        valid_rows = [row for row in changes if not self.is_orphan(feed, row)]
        for row in orphans if origin else ():
            self.park(feed, row, origin)
        deletes = [row for row in valid_rows if row["flag"] == "D"]
        for row in deletes:
            self._put(feed, feed.key_of(row), None)
        upserts_by_key = {
            feed.key_of(row): row
            for flag in "AO"
            for row in valid_rows
            if row["flag"] == flag
        }
        upsert_count = 0
        for key, row in upserts_by_key.items():
            existing_row = self.tables[feed.name].get(key)
            merged_row = {**(existing_row or dict.fromkeys(feed.types)), **row}
            upsert_count += merged_row != existing_row
            self._put(feed, key, merged_row)
        return len(changes), upsert_count, len(deletes), len(orphans)

    def park(self, feed, row, origin):
        metadata = {
            "feed_name": origin["feed_name"],
            "requested_date": origin["requested_date"],
        }
        entry = QueueEntry(
            metadata,
            feed,
            (1, datetime.min, len(self.queue)),
            {**dict.fromkeys(feed.types), **row},
        )
        if entry.identity not in self.identities:
            self.identities.add(entry.identity)
            self.queue.append(entry)

    def load(self, deliveries):
        """Load one cycle's deliveries, parent feeds first. Return (delivery, status, counts) for each one processed."""

        def sort_key(delivery):
            feed = self.all_feeds.get(delivery["feed_name"].lower())
            return feed.row["load_rank"] if feed else len(self.all_feeds) + 1, arrival(
                delivery
            )

        processed = []
        for delivery in sorted(deliveries, key=sort_key):
            if (
                delivery["forced"]
                or self.ledger.get(scope_key(delivery)) not in DONE_STATUSES
            ):
                status, _, payload = self.judge(delivery)
                counts = (
                    self.merge(payload.feed, payload.changes, delivery)
                    if payload
                    else ZERO_COUNTS
                )
                self.ledger[scope_key(delivery)] = status
                processed.append((delivery, status, counts))
        return processed

    def load_day(self, day):
        return self.load(
            [
                delivery
                for delivery in self.deliveries
                if delivery["requested_date"] == day
            ]
        )

    def retry(self, entry, extra_fincodes=None):
        """Record one retry attempt for an entry, without merging it, and return the outcome."""
        company_exists = self.has(COMPANIES, entry.fincode) or entry.fincode in (
            extra_fincodes or ()
        )
        if entry.fincode is not None and not company_exists:
            outcome = "pending"
        elif (
            entry.fincode is None
            or not entry.fits
            or self.names_unknown_parent(entry.feed, entry.change)
        ):
            outcome = "failed"
        else:
            outcome = "resolved"
        entry.resolved = outcome == "resolved"
        entry.retry_count += not entry.resolved
        return outcome

    def replay(self):
        """Retry each eligible queue entry once, merge those that resolve, and return (entry, outcome) pairs."""
        results = []
        candidates = [entry for entry in self.queue if entry.is_candidate]
        for entry in sorted(
            candidates, key=lambda entry: (entry.row["requested_date"], entry.order)
        ):
            results.append((entry, self.retry(entry)))
            if entry.resolved:
                self.merge(entry.feed, [entry.change])
        return results

    def rows(self, table):
        return [
            tuple(row[name] for name in self.feeds[table].types)
            for row in self.tables[table].values()
        ]
