"""Expected rows for each query. Each query function is named after its query and takes a fresh `Store`."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

from tests.model.payloads import (
    ABSENT,
    INVALID_JSON,
    WHITESPACE,
    Payload,
    clean_flag,
    comparable,
    parse,
)
from tests.model.store import (
    COMPANIES,
    DONE_STATUSES,
    ZERO_COUNTS,
    Store,
    has_successful_response,
    read,
    scope_key,
)

TODAY = date(2024, 3, 30)
NOW = datetime(2024, 3, 31)
WEEK = [TODAY - timedelta(days=days_ago) for days_ago in range(6, -1, -1)]


def _successful_responses(store):
    return [
        (delivery, store.payload_of(delivery))
        for delivery in store.deliveries
        if has_successful_response(delivery)
    ]


def _valid_deliveries(store, table):
    classified = [
        (delivery, store.judge(delivery)[2])
        for delivery in store.deliveries
        if delivery["feed_name"].lower() == table
    ]
    return [(delivery, payload) for delivery, payload in classified if payload]


def _retryable_entries(store):
    return [entry for entry in store.queue if entry.is_candidate]


def payload_shapes(store: Store):
    return [
        (
            delivery["delivery_id"],
            payload.shape,
            len(payload.records),
            len(payload.names),
        )
        for delivery, payload in _successful_responses(store)
    ]


def explode_payloads(store: Store):
    for delivery, payload in _successful_responses(store):
        for row_seq, record in enumerate(payload.records):
            flag = next(
                (value for name, value in record.items() if name.lower() == "flag"),
                None,
            )
            null_count = sum(value is None for value in record.values())
            summary = (
                len(record),
                null_count,
                flag if isinstance(flag, str) else None,
                comparable(record),
            )
            yield delivery["delivery_id"], row_seq, delivery["feed_name"], *summary


def payload_fingerprints(store: Store):
    groups = defaultdict(list)
    for delivery, payload in _successful_responses(store):
        if payload.value is not INVALID_JSON:
            groups[comparable(payload.value)].append(delivery["delivery_id"])
    return [
        (delivery_id, min(ids), len(ids))
        for ids in groups.values()
        for delivery_id in ids
    ]


def resolve_columns(store: Store):
    for delivery, payload in store.data_deliveries():
        for position, (name, column, resolution) in enumerate(payload.fates):
            yield delivery["delivery_id"], name, position, column, resolution


def coerce_values(store: Store):
    index_by_type = {"int": 0, "bigint": 0, "timestamp_ntz": 2, "string": 3}
    for delivery, payload in store.data_deliveries():
        for row_seq, row in enumerate(payload.rows):
            for column, value in row.items():
                index = index_by_type.get(payload.feed.types[column], 1)
                outputs = [None] * 4
                outputs[index] = (
                    float(value) if index == 1 and value is not None else value
                )
                yield delivery["delivery_id"], row_seq, column, *outputs


def normalize_board_rows(store: Store):
    for delivery, payload in store.data_deliveries("board"):
        supplied_columns = ",".join(
            name for name in payload.feed.types if name in payload.changes[0]
        )
        for row_seq, row in enumerate(payload.changes):
            yield delivery["delivery_id"], row_seq, *(
                row.get(name) for name in payload.feed.types
            ), supplied_columns


def coercion_losses(store: Store):
    counts = defaultdict(Counter)
    for _, payload in store.data_deliveries():
        for record, row in zip(payload.records, payload.rows, strict=True):
            for column, name in payload.sources.items():
                raw_value = record.get(name, ABSENT)
                is_blank = isinstance(raw_value, str) and not raw_value.strip(
                    WHITESPACE
                )
                conditions = (
                    raw_value is ABSENT,
                    raw_value is None,
                    is_blank,
                    row[column] is None,
                )
                counts[payload.feed.name, column][(*conditions, True).index(True)] += 1
    return [
        (*key, outcomes.total(), *(outcomes[outcome] for outcome in range(5)))
        for key, outcomes in counts.items()
    ]


def validate_batches(store: Store):
    return [
        (delivery["delivery_id"], not payload.findings[0], *payload.findings)
        for delivery, payload in store.data_deliveries()
    ]


def check_constraints(store: Store):
    violating_rows = defaultdict(list)
    for delivery, payload in store.data_deliveries():
        for row_seq, column, rule in payload.violations:
            violating_rows[delivery["delivery_id"], column, rule].append(row_seq)
    return [
        (*key, len(row_seqs), min(row_seqs)) for key, row_seqs in violating_rows.items()
    ]


def foreign_key_violations(store: Store):
    for delivery, payload in store.data_deliveries("complistings"):
        for row_seq, row in enumerate(payload.rows):
            if store.names_unknown_parent(payload.feed, row) and not store.is_orphan(
                payload.feed, row
            ):
                yield delivery["delivery_id"], row_seq, row["fincode"], row["stk_id"]


def restricted_deletes(store: Store):
    for delivery, payload in store.data_deliveries(COMPANIES, "stockexchangemaster"):
        for (key,) in {
            payload.feed.key_of(row) for row in payload.rows if row.get("flag") == "D"
        }:
            for child_table, row_count in store.holders(payload.feed.name, key).items():
                yield delivery[
                    "delivery_id"
                ], key, child_table, payload.feed.name, row_count


def classify_deliveries(store: Store):
    return [
        (delivery["delivery_id"], *store.judge(delivery)[:2])
        for delivery in store.deliveries
    ]


def archive_payloads(store: Store):
    classify_deliveries(store)
    for delivery in store.archived:
        date_fields = (
            delivery["requested_date"],
            delivery["received_at"],
            delivery["received_at"].date(),
        )
        yield delivery["delivery_id"], delivery["feed_name"], *date_fields, comparable(
            parse(delivery["body"])
        )


def results_changed_cells(store: Store):
    for delivery, payload in _valid_deliveries(store, "resultsf_ind_ex1"):
        feed = payload.feed
        upserts_by_key = {
            feed.key_of(row): row
            for flag in "AO"
            for row in payload.changes
            if row["flag"] == flag
        }
        for key in upserts_by_key.keys() & store.tables[feed.name].keys():
            for column, new_value in upserts_by_key[key].items():
                old_value = store.tables[feed.name][key][column]
                if feed.types[column] == "double" and old_value != new_value:
                    yield delivery["delivery_id"], *key, column, old_value, new_value


def _archived_payloads(store):
    rows = read(store.data_dir, "raw_api_payloads")
    for row in sorted(
        rows, key=lambda row: (row["received_at"] or datetime.min, row["payload_id"])
    ):
        if feed := store.feed_of(row):
            yield row, Payload(parse(row["payload"]), feed)


def schema_drift(store: Store):
    unknown_fields = defaultdict(list)
    for row, payload in _archived_payloads(store):
        for row_seq, record in enumerate(payload.records):
            for name in record:
                normalized_name = name.strip(WHITESPACE).lower()
                if (
                    normalized_name not in payload.feed.types
                    and normalized_name not in payload.feed.aliases
                ):
                    occurrence = (
                        row["payload_id"],
                        (row["payload_id"], row_seq),
                        name,
                        row["requested_date"],
                    )
                    unknown_fields[payload.feed.name, normalized_name].append(
                        occurrence
                    )
    for key, occurrences in unknown_fields.items():
        payload_ids, row_ids, spellings, dates = map(
            set, zip(*occurrences, strict=True)
        )
        yield *key, len(payload_ids), len(row_ids), len(spellings), min(dates), max(
            dates
        )


def rebuild_from_archive(store: Store):
    store.tables["board"].clear()
    for _, payload in _archived_payloads(store):
        if payload.feed.name == "board" and payload.is_valid:
            store.merge(payload.feed, payload.changes)
    return store.rows("board")


def _ingest_table(store, table):
    for delivery, payload in _valid_deliveries(store, table):
        store.merge(payload.feed, payload.changes, delivery)
    return store.rows(table)


def ingest_price_feed(store: Store):
    return _ingest_table(store, "monthlyprice")


def ingest_company_feed(store: Store):
    return _ingest_table(store, COMPANIES)


def ingest_board_feed(store: Store):
    return _ingest_table(store, "board")


def ingest_listings_feed(store: Store):
    return _ingest_table(store, "complistings")


def ingest_results_feed(store: Store):
    return _ingest_table(store, "resultsf_ind_ex1")


def stream_ingest_feed(store: Store):
    for delivery, payload in store.data_deliveries("monthlyprice"):
        if payload.is_valid:
            store.merge(payload.feed, payload.changes, delivery)
    return store.rows("monthlyprice")


def daily_load(store: Store):
    return [
        (delivery["delivery_id"], delivery["feed_name"], status, *counts)
        for delivery, status, counts in store.load_day(TODAY)
    ]


def backfill_week(store: Store):
    for day in WEEK:
        processed = store.load_day(day)
        for table, rows in store.tables.items():
            runs = [
                (status, counts)
                for delivery, status, counts in processed
                if delivery["feed_name"].lower() == table
            ]
            done_count = sum(status in DONE_STATUSES for status, _ in runs)
            totals = (sum(counts[index] for _, counts in runs) for index in range(4))
            yield day, table, done_count, len(runs) - done_count, *totals, len(rows)


def retry_summary(store: Store):
    outcomes = defaultdict(Counter)
    for entry, outcome in store.replay():
        outcomes[entry.row["feed_name"].lower()][outcome] += 1
    return [
        (feed, counts.total(), counts["resolved"], counts["pending"], counts["failed"])
        for feed, counts in outcomes.items()
    ]


def scheduled_cycle(store: Store):
    store.load_day(TODAY)
    return [
        (*row, len(store.tables[row[0]]) if row[0] in store.tables else None)
        for row in retry_summary(store)
    ]


def resume_unfinished_runs(store: Store):
    runs = [
        run
        for run in read(store.data_dir, "ingestion_runs")
        if run["status"] not in DONE_STATUSES
    ]
    latest_by_scope = {scope_key(delivery): delivery for delivery in store.deliveries}
    pending = sorted(
        (
            latest_by_scope[scope_key(run)]
            for run in runs
            if scope_key(run) in latest_by_scope
        ),
        key=lambda delivery: delivery["requested_date"],
    )
    rerun_results = {
        scope_key(delivery): (delivery["delivery_id"], status, *counts)
        for _, daily_deliveries in groupby(
            pending, key=lambda row: row["requested_date"]
        )
        for delivery, status, counts in store.load(daily_deliveries)
    }
    return [
        (
            run["run_id"],
            run["status"],
            *rerun_results.get(scope_key(run), (None, run["status"], *ZERO_COUNTS)),
        )
        for run in runs
    ]


def window_of(delivery):
    """Return the local time of the latest schedule slot, across all feed groups, at or before `received_at`."""
    slot_times = [(hour, 5) for hour in range(9, 24)] + [
        (10, 35),
        (13, 35),
        (16, 35),
        (22, 35),
        (22, 45),
        (23, 30),
    ]
    local_time = delivery["received_at"] + timedelta(hours=5, minutes=30)
    day_slots = [
        datetime(local_time.year, local_time.month, local_time.day, *time)
        for time in slot_times
    ]
    return max(
        slot
        for slot in day_slots + [max(day_slots) - timedelta(days=1)]
        if slot <= local_time
    )


def scheduler_stream(store: Store):
    for _, window_deliveries in groupby(store.deliveries, key=window_of):
        for delivery, status, counts in store.load(window_deliveries):
            feed = store.feed_of(delivery)
            yield delivery["delivery_id"], *scope_key(
                delivery
            ), feed and feed.name, status, *counts
        store.replay()


def quarantine_append(store: Store):
    feed = store.feeds["monthlyprice"]
    initial_queue_size = len(store.queue)
    changes = read(store.data_dir, "price_changes")
    rejected_batch_ids = {
        row["batch_id"] for row in changes if None in feed.key_of(row)
    }
    for row in changes:
        if row["batch_id"] not in rejected_batch_ids and store.is_orphan(feed, row):
            values = {name: row[name] for name in feed.types} | {
                "flag": clean_flag(row["flag"])
            }
            store.park(
                feed,
                values,
                {"feed_name": "Monthlyprice", "requested_date": row["requested_date"]},
            )
    reason = "Missing fincode in company_master"
    return [
        (*entry.identity[:2], *entry.identity[2], reason, 0, False)
        for entry in store.queue[initial_queue_size:]
    ]


def retry_candidates(store: Store):
    return [
        (
            entry.row["reject_id"],
            entry.row["feed_name"],
            entry.fincode,
            store.has(COMPANIES, entry.fincode),
            5 - entry.retry_count,
        )
        for entry in _retryable_entries(store)
    ]


def advance_retry_state(store: Store):
    outcomes = dict(store.replay())
    for entry in store.queue:
        outcome = outcomes.get(entry, "skipped")
        resolved_at = NOW if outcome == "resolved" else entry.row["resolved_at"]
        retried_at = entry.row["last_retry_at"] if outcome == "skipped" else NOW
        should_alert = outcome == "pending" and entry.retry_count == 5
        yield entry.row[
            "reject_id"
        ], outcome, entry.retry_count, entry.resolved, resolved_at, retried_at, should_alert


def replay_quarantine(store: Store):
    store.replay()
    return store.rows("monthlyprice")


def replay_until_settled(store: Store):
    company_deliveries = _valid_deliveries(store, COMPANIES)
    upserts = [
        (delivery["requested_date"], row)
        for delivery, payload in company_deliveries
        for row in payload.changes
        if row["flag"] in ("A", "O")
    ]
    fincodes_by_day = {
        day: {
            row["fincode"] for requested_date, row in upserts if requested_date <= day
        }
        for day in WEEK
    }
    for entry in store.queue:
        if entry.resolved:
            continue
        attempts, settled_on = 0, None
        for day in WEEK:
            if entry.is_candidate and day >= entry.row["requested_date"]:
                store.retry(entry, fincodes_by_day[day])
                attempts += 1
                settled_on = None if entry.is_candidate else day
        state = (
            "resolved"
            if entry.resolved
            else "waiting" if entry.is_candidate else "exhausted"
        )
        yield entry.row["reject_id"], state, entry.retry_count, attempts, settled_on


def missing_parents(store: Store):
    orphans_by_fincode = defaultdict(list)
    for entry in store.queue:
        if (
            not entry.resolved
            and entry.fincode is not None
            and not store.has(COMPANIES, entry.fincode)
        ):
            orphans_by_fincode[entry.fincode].append(entry)
    for rank, fincode in enumerate(
        sorted(
            orphans_by_fincode, key=lambda code: (-len(orphans_by_fincode[code]), code)
        ),
        1,
    ):
        entries = orphans_by_fincode[fincode]
        dates = [entry.row["requested_date"] for entry in entries]
        feeds = {entry.row["feed_name"].lower() for entry in entries}
        exhausted_count = sum(entry.retry_count >= 5 for entry in entries)
        yield fincode, rank, len(entries), exhausted_count, len(feeds), min(dates), max(
            dates
        )


def replay_conflicts(store: Store):
    feed = store.feeds["monthlyprice"]
    changes = defaultdict(list)
    for row in read(store.data_dir, "price_changes"):
        if clean_flag(row["flag"]) in ("A", "O", "D"):
            changes[feed.key_of(row)].append((row["requested_date"], row["batch_id"]))
    for entry in _retryable_entries(store):
        key = feed.key_of(entry.values)
        if entry.feed is feed and None not in key and store.has(COMPANIES, key[0]):
            if newer_changes := [
                change
                for change in changes[key]
                if change[0] > entry.row["requested_date"]
            ]:
                yield entry.row["reject_id"], *key, len(newer_changes), *map(
                    max, zip(*newer_changes, strict=True)
                )


def stream_late_parents(store: Store):
    first_delivery_by_fincode = {}
    for delivery, payload in store.data_deliveries(COMPANIES):
        for row in payload.changes if payload.is_valid else ():
            if row["flag"] in ("A", "O"):
                first_delivery_by_fincode.setdefault(row["fincode"], delivery)
    for entry in _retryable_entries(store):
        if entry.fincode in first_delivery_by_fincode and not store.has(
            COMPANIES, entry.fincode
        ):
            delivery = first_delivery_by_fincode[entry.fincode]
            released_at = max(
                delivery["received_at"], entry.row["created_at"] or datetime.min
            )
            yield entry.row["reject_id"], entry.fincode, delivery[
                "delivery_id"
            ], released_at
