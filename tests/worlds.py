"""Helpers for building small hand-written or random test datasets. All companies, people and payloads are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.schemas import (
    ARCHIVE,
    DELIVERIES,
    LEDGER,
    QUEUE,
    REGISTRY,
    SCHEMAS,
    SCOPE_COLUMNS,
    bulk_schema,
)

TODAY = date(2024, 3, 30)
NOW = datetime(2024, 3, 31)
PRICE_VALUES = {
    "scripcode": "int",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
}
PRICE_VALUES |= {"volume": "decimal(38,10)", "value": "double"}


def _make_feed(name, group, key, values, parents=(), aliases=None):
    max_lengths = {"flag": 1, "compname": 8, "dirname": 8, "result_type": 2}
    columns = {**key, **values, "flag": "string"} if values is not None else {}
    return {
        "feed_name": name,
        "feed_group": group,
        "key_columns": list(key),
        "parents": [
            {"column_name": column, "parent_table": table} for column, table in parents
        ],
        "aliases": [
            {"alias_name": alias, "column_name": column}
            for alias, column in (aliases or {}).items()
        ],
        "table_columns": [
            {
                "column_name": column,
                "column_type": data_type,
                "max_length": max_lengths.get(column),
            }
            for column, data_type in columns.items()
        ],
    }


def _bigint_columns(*names):
    return dict.fromkeys(names, "bigint")


_COMPANY_FK = [("fincode", "company_master")]
_EXCHANGE_FK = [("stk_id", "stockexchangemaster")]
_BODIES_WITHOUT_ROWS = ("0", "{}", '{"Table":[{}]}', '{"Table":[null]}')

FEEDS = [
    {**feed, "load_rank": rank}
    for rank, feed in enumerate(
        [
            _make_feed(
                "Stockexchangemaster",
                "eod",
                _bigint_columns("stk_id"),
                {"stk_name": "string"},
            ),
            _make_feed(
                "Company_master",
                "company_master",
                _bigint_columns("fincode"),
                {"scripcode": "int", "compname": "string"},
            ),
            _make_feed(
                "Board",
                "eod",
                _bigint_columns("fincode", "serialno"),
                {"effect_date": "timestamp_ntz", "dirname": "string"},
                _COMPANY_FK,
            ),
            _make_feed(
                "Finance_bs", "eod", _bigint_columns("fincode"), None, _COMPANY_FK
            ),
            _make_feed(
                "Resultsf_IND_Ex1",
                "results",
                {"fincode": "bigint", "result_type": "string"},
                {"net_sales": "double", "debt_equity_ratio": "double"},
                _COMPANY_FK,
                {"debt/equity ratio": "debt_equity_ratio"},
            ),
            _make_feed(
                "Complistings",
                "eod",
                _bigint_columns("fincode", "stk_id"),
                {},
                _COMPANY_FK + _EXCHANGE_FK,
            ),
            _make_feed(
                "Monthlyprice",
                "eod",
                _bigint_columns("fincode", "month", "year"),
                PRICE_VALUES,
                _COMPANY_FK,
            ),
        ],
        1,
    )
]

TABLE_SCHEMAS = {
    feed["feed_name"].lower(): ", ".join(
        f"{column['column_name']} {column['column_type']}"
        for column in feed["table_columns"]
    )
    for feed in FEEDS
    if feed["table_columns"]
}
INPUT_SCHEMAS = {
    **TABLE_SCHEMAS,
    **{name: SCHEMAS[name] for name in (REGISTRY, DELIVERIES, LEDGER, QUEUE, ARCHIVE)},
    "price_changes": bulk_schema(TABLE_SCHEMAS["monthlyprice"]),
}


def append_parquet_file(base_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file. Requires an active Spark session."""
    table_dir = Path(base_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_dataset(base_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except the registry, which defaults to FEEDS."""
    for name in INPUT_SCHEMAS:
        append_parquet_file(
            base_dir, name, tables.get(name, FEEDS if name == REGISTRY else [])
        )
    return str(base_dir)


def make_company_rows(*fincodes: int) -> list[dict]:
    return [{"fincode": fincode, "flag": "A"} for fincode in fincodes]


def make_price_row(fincode, flag="A", month=1, **values) -> dict:
    return {"fincode": fincode, "month": month, "year": 2024, **values, "flag": flag}


def make_body(*records: dict) -> str:
    return json.dumps({"Table": records})


def delivery(feed_name: str, *records: dict, **overrides) -> dict:
    return {"feed_name": feed_name, "body": make_body(*records), **overrides}


def sequence_deliveries(*deliveries: dict, first_id: int = 1) -> list[dict]:
    """Fill in delivery defaults: sequential IDs, unique scopes and HTTP 200 responses a minute apart on TODAY."""
    return [
        {
            "delivery_id": delivery_id,
            "requested_date": TODAY,
            "execution_context": f"manual_{delivery_id}",
            "execution_window": "daily",
            "forced": False,
            "received_at": datetime(2024, 3, 30) + timedelta(minutes=delivery_id),
            "faults": [],
            "http_status": 200,
            **overrides,
        }
        for delivery_id, overrides in enumerate(deliveries, first_id)
    ]


def run(run_id: int, status: str, feed_name: str = "Board", **overrides) -> dict:
    scope = {
        "requested_date": TODAY,
        "execution_context": f"old_{run_id}",
        "execution_window": "daily",
    }
    finished_at = datetime(2024, 3, 29) + timedelta(minutes=run_id)
    return {
        "run_id": run_id,
        "feed_name": feed_name,
        "status": status,
        "finished_at": finished_at,
        **scope,
        **overrides,
    }


def entry(reject_id: int, feed_name: str, row: dict, **overrides) -> dict:
    metadata = {
        "feed_name": feed_name,
        "requested_date": TODAY,
        "reason": "Missing fincode in company_master",
    }
    return {
        "reject_id": reject_id,
        **metadata,
        "row_payload": json.dumps(row),
        **overrides,
    }


class RandomDataset:
    """Generate random tables with low-cardinality companies, scopes and payloads so that most records interact.

    Malformed data (invalid numbers, truncated bodies, unexpected names) is injected deliberately.
    """

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = lambda *options: self.random.choice(options)
        self.sent: dict[str, list[list[dict]]] = {}

    def rarely(self, default, *alternatives, chance=0.04):
        return self.pick(*alternatives) if self.random.random() < chance else default

    def day(self) -> date:
        return TODAY - timedelta(days=self.pick(0, 0, 0, 1, 2, 3, 4, 6, 8))

    def time(self) -> datetime:
        hours = self.random.randrange(0, 30, 2)
        micros = self.pick(0, 0, 1_500_000, 300_000_000)
        return datetime(2024, 3, self.pick(9, 16, 29)) + timedelta(
            hours=hours, microseconds=micros
        )

    def fincode(self) -> int:
        return self.rarely(self.pick(0, 5_000_000_000, *range(2, 14)), 1, chance=0.3)

    def value(self, data_type: str):
        edge_cases = (None, "", "  ", "N.A.", True, {"a": 1}, [1])
        if data_type == "string":
            return self.rarely(
                self.pick("Ab", " pad ", "Çé😀", 17, "true"),
                *edge_cases,
                "far too long",
                chance=0.15,
            )
        if data_type == "timestamp_ntz":
            valid_timestamp = self.pick(
                "/Date(1710037800123)/", "2024-03-10 02:30:00.25", "2024-02-29"
            )
            return self.rarely(
                valid_timestamp, *edge_cases, "/Date(-1)/", "2023-02-29", 5, chance=0.2
            )
        if data_type == "int":
            return self.rarely(
                self.pick(7, "8", "9.0", " 1e1 "), *edge_cases, 1.5, 2**31, chance=0.15
            )
        return self.rarely(
            self.pick(1, 1.0, "1.25", 2.5e-7, "+3e2", -0.0),
            *edge_cases,
            "NaN",
            "1e999",
            "1,2",
            chance=0.15,
        )

    def record(self, feed: dict, columns: list[dict], flags: str) -> dict:
        key_values = {
            "fincode": self.fincode(),
            "stk_id": self.pick(1, 2, 3, 4, 5),
            "result_type": self.pick("Q", "AR"),
        }
        record = {}
        for name in feed["key_columns"]:
            key_value = key_values.get(name, 2024 if name == "year" else 1)
            record[name.upper()] = self.rarely(
                self.pick(key_value, str(key_value)), None, "x", " ", chance=0.01
            )
        for column in columns:
            if self.rarely(True, False):
                record[column["column_name"].title()] = self.value(
                    column["column_type"]
                )
        return record | {
            "Flag": self.rarely(self.pick(*flags), "a", None, "D ", "XY", chance=0.01)
        }

    def records(self, feed: dict) -> list[dict]:
        sent_payloads = self.sent.setdefault(feed["feed_name"], [])
        if sent_payloads and self.random.random() < 0.45:
            return [
                dict(reversed(record.items()))
                for record in self.pick(*sent_payloads[:2])
            ]
        value_columns = [
            column
            for column in feed["table_columns"]
            if column["column_name"] not in (*feed["key_columns"], "flag")
        ]
        sampled_columns = [
            column for column in value_columns if self.random.random() < 0.6
        ]
        flags = "AODDD" if feed["parents"] else "AOD"
        records = [
            self.record(feed, sampled_columns, flags)
            for _ in range(self.pick(1, 1, 2, 4))
        ]
        extra_fields = self.rarely(
            {},
            {" close": 9},
            {"Debt/Equity Ratio ": 2},
            {"Remarks": None, "remarks ": 1},
            chance=0.3,
        )
        sent_payloads.append([records[0] | extra_fields, *records[1:]])
        return sent_payloads[-1]

    def delivery(self) -> dict:
        feed = self.pick(
            *FEEDS, FEEDS[0], FEEDS[1], FEEDS[1], FEEDS[1], FEEDS[5], FEEDS[6]
        )
        body = json.dumps({"Table": self.records(feed)}, indent=self.pick(None, 1))
        return {
            "feed_name": self.rarely(
                feed["feed_name"], feed["feed_name"].upper(), "Board ", "Unknown"
            ),
            "requested_date": self.day(),
            "execution_context": self.pick(
                "scheduler", "scheduler_2", "backfill", "manual"
            ),
            "execution_window": self.pick("daily", "eod_primary", "eod_retry"),
            "forced": self.random.random() < 0.3,
            "received_at": self.time(),
            "faults": self.rarely(
                [], [429], [0, 503], [500, 500, 0], [0, 0, 502, 429], chance=0.1
            ),
            "http_status": self.rarely(200, 204, 403, 404, 401, 503, None, chance=0.1),
            "body": self.rarely(
                body, None, "", body[:-1], body + "]", *_BODIES_WITHOUT_ROWS, chance=0.1
            ),
        }

    def entry(self, reject_id: int) -> dict:
        feed = self.pick(*FEEDS, FEEDS[5], FEEDS[6], FEEDS[6])
        value_columns = [
            column
            for column in feed["table_columns"]
            if column["column_name"] not in (*feed["key_columns"], "flag")
        ]
        record = {
            name: value
            for name, value in self.record(feed, value_columns, "AOD").items()
            if self.rarely(True, False)
        }
        return entry(
            reject_id,
            self.rarely(feed["feed_name"], feed["feed_name"].lower(), chance=0.1),
            {},
        ) | {
            "row_payload": self.rarely(json.dumps(record), "[1]", "{", "{}"),
            "requested_date": self.day(),
            "created_at": self.rarely(self.time(), None, chance=0.2),
            "retry_count": self.pick(None, 0, 1, 4, 4, 5, 7),
            "resolved": self.pick(None, False, False, True),
            "payload_hash": self.pick(None, "same", f"hash{reject_id}"),
        }

    def typed_price(self, flag) -> dict:
        values = {
            name: self.pick(None, 1.0, 1.0, 0.0, -0.0, math.nan)
            for name in PRICE_VALUES
        }
        values |= {
            "scripcode": self.pick(None, 7),
            "volume": self.pick(None, Decimal(0), Decimal("1.25")),
        }
        return make_price_row(self.fincode(), flag, self.pick(1, 1, 2), **values)

    def batch(self, batch_id: int) -> list[dict]:
        rows = []
        fields = self.random.sample(list(PRICE_VALUES), self.pick(0, 1, 2, 7))
        for row_seq in range(self.pick(1, 2, 5, 5, 9, 70)):
            row = self.typed_price(
                self.pick("A", "O", "O", "D", "D", "D", " o", "d ", "X", "", None)
            )
            row |= {
                "month": self.rarely(row["month"], None, chance=0.005),
                "requested_date": self.day(),
            }
            metadata = {
                "sent_fields": [name for name in fields if self.pick(True, False)],
                "received_at": self.time(),
            }
            rows += [
                row | metadata | {"batch_id": batch_id, "row_seq": row_seq}
            ] * self.pick(1, 1, 1, 2)
        return rows

    def run(self, run_id: int, scope: tuple) -> dict:
        rare_statuses = (
            "STARTED",
            "EMPTY",
            "API_ERROR",
            "SKIPPED_CIRCUIT_BREAKER",
            "odd",
        )
        statuses = ("SUCCESS",) * 5 + ("FAILED",) * 4 + rare_statuses
        counts = {
            f"rows_{kind}": self.pick(None, 0, 3, 4, 60, 900)
            for kind in ("received", "deleted", "rejected")
        }
        return dict(zip(SCOPE_COLUMNS, scope, strict=True)) | {
            "run_id": run_id,
            "status": self.pick(*statuses),
            "duration_seconds": self.pick(None, 0, 2, 30),
            "error_message": self.pick(None, "", "line one\nline two 😀" * 5),
            "payload_hash": self.pick(None, "opaque"),
            "finished_at": self.rarely(self.time(), None, chance=0.1),
            **counts,
        }

    def tables(self) -> dict[str, list[dict]]:
        deliveries = sequence_deliveries(*(self.delivery() for _ in range(900)))
        shared_scope_fields = {
            name: deliveries[0][name]
            for name in ("execution_context", "execution_window")
        }
        deliveries = [
            row | shared_scope_fields if self.random.random() < 0.3 else row
            for row in deliveries
        ]
        scopes = dict.fromkeys(
            tuple(row[name] for name in SCOPE_COLUMNS) for row in deliveries[:220]
        )
        archive_rows = [
            {
                **row,
                "payload_id": row["delivery_id"],
                "delivery_id": None,
                "payload": row["body"] or "{}",
            }
            | self.rarely({}, {"received_at": None})
            for row in deliveries[:400]
        ]
        return {
            "stockexchangemaster": [{"stk_id": 1}, {"stk_id": 2}, {"stk_id": 3}],
            "company_master": make_company_rows(0, 1, 2, 3, 4, 5, 6, 5_000_000_000),
            "board": [{"fincode": 2, "serialno": 1, "dirname": "Ab"}],
            "complistings": [{"fincode": 3, "stk_id": 1, "flag": "A"}],
            "resultsf_ind_ex1": [
                {"fincode": 1, "result_type": "Q", "net_sales": 1.0, "flag": "O"}
            ],
            "monthlyprice": [
                make_price_row(1, close=1.0, open=2.0),
                make_price_row(4, None),
                make_price_row(0, "O", scripcode=7),
            ],
            "price_changes": [
                row
                for batch_id in self.random.sample(range(-50, 10**12), 80)
                for row in self.batch(batch_id)
            ],
            DELIVERIES: deliveries,
            LEDGER: [self.run(run_id, scope) for run_id, scope in enumerate(scopes)],
            QUEUE: [self.entry(reject_id) for reject_id in range(70)],
            ARCHIVE: archive_rows,
        }
