"""Reference model for payload parsing, type conversion and validation."""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from functools import cached_property

INVALID_JSON = object()
ABSENT = object()
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
INTEGER_BITS = {"int": 32, "bigint": 64}


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def comparable(value):
    """Return a hashable representation that compares equal for equal JSON values."""
    if isinstance(value, dict):
        return frozenset((name, comparable(member)) for name, member in value.items())
    if isinstance(value, list):
        return tuple(map(comparable, value))
    return (bool, value) if isinstance(value, bool) else value


def clean_flag(flag):
    return (flag or "").strip(WHITESPACE).upper() or None


def _number(value):
    if type(value) in (int, Decimal):
        return Decimal(value)
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        return Decimal(value.strip())
    return None


def _parse_timestamp(value):
    try:
        if epoch := re.fullmatch(r"/Date\((\d+)\)/", value, re.ASCII):
            return datetime(1970, 1, 1) + timedelta(milliseconds=int(epoch[1]))
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?", value, re.ASCII
        ):
            return datetime.fromisoformat(value)
    except (TypeError, ValueError, OverflowError):
        pass
    return None


def convert(value, data_type):
    """Return the value cast to `data_type` and, if a number does not fit the type, the violated rule."""
    if data_type == "string":
        is_text = isinstance(value, str) and value.strip(WHITESPACE)
        return (str(value) if is_text or type(value) in (int, Decimal) else None), None
    if data_type == "timestamp_ntz":
        return _parse_timestamp(value), None
    number = _number(value)
    if number is None:
        return None, None
    if data_type == "double":
        return (
            (None, "out_of_range")
            if math.isinf(float(number))
            else (float(number), None)
        )
    if data_type in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[data_type] - 1)
        if number != number.to_integral_value():
            return None, "fraction"
        return (
            (int(number), None) if -limit <= number < limit else (None, "out_of_range")
        )
    if number.copy_abs() >= 10**28:
        return None, "out_of_range"
    return number.quantize(Decimal("1e-10"), context=Context(38, ROUND_HALF_UP)), None


@dataclass
class Feed:
    """A feed definition built from a registry row."""

    row: dict

    def __post_init__(self):
        self.name = self.row["feed_name"].lower()
        self.key = self.row["key_columns"]
        self.types = {
            column["column_name"]: column["column_type"]
            for column in self.row["table_columns"]
        }
        self.limits = {
            column["column_name"]: column["max_length"]
            for column in self.row["table_columns"]
        }
        self.aliases = {
            alias["alias_name"]: alias["column_name"] for alias in self.row["aliases"]
        }
        self.parents = {
            parent["parent_table"]: parent["column_name"]
            for parent in self.row["parents"]
        }

    def key_of(self, row):
        return tuple(row.get(name) for name in self.key)


class Payload:
    """A parsed response body, interpreted against a feed's schema."""

    def __init__(self, value, feed: Feed | None = None):
        self.value = value
        self.feed = feed
        table = value.get("Table") if isinstance(value, dict) else None
        if value is INVALID_JSON:
            self.shape = "broken"
        elif not value:
            self.shape = "empty"
        elif not isinstance(table, list) or not all(
            isinstance(record, dict) for record in table
        ):
            self.shape = "malformed"
        else:
            self.shape = "rows" if any(table) else "empty"
        self.records = table if self.shape == "rows" else []
        self.names = list(
            dict.fromkeys(name for record in self.records for name in record)
        )

    @cached_property
    def fates(self):
        """Return (field name, column name, mapping status) for each field, in order of first appearance."""
        mappings, seen_columns = [], set()
        for name in self.names:
            normalized = name.strip(WHITESPACE).lower()
            column = self.feed.aliases.get(normalized, normalized)
            status = (
                "unknown"
                if column not in self.feed.types
                else "shadowed" if column in seen_columns else "supplied"
            )
            seen_columns.add(column)
            mappings.append((name, column, status))
        return mappings

    @cached_property
    def sources(self):
        return {
            column: name for name, column, status in self.fates if status == "supplied"
        }

    @cached_property
    def rows(self):
        """Return the records with supplied columns cast to their types, without normalizing the flag."""
        return [
            {
                column: convert(record.get(name), self.feed.types[column])[0]
                for column, name in self.sources.items()
            }
            for record in self.records
        ]

    @cached_property
    def changes(self):
        return [
            {**row, "flag": clean_flag(row["flag"]) if "flag" in row else "O"}
            for row in self.rows
        ]

    @cached_property
    def violations(self):
        """Return (row_seq, column, rule) for each constraint violation."""
        violations = []
        for row_seq, record in enumerate(self.records):
            for column, name in self.sources.items():
                value, rule = convert(record.get(name), self.feed.types[column])
                if value is None and not rule and column in self.feed.key:
                    rule = "null_key"
                if isinstance(value, str) and self.feed.limits[column] is not None:
                    if (
                        len(value.strip(WHITESPACE) if column == "flag" else value)
                        > self.feed.limits[column]
                    ):
                        rule = "too_long"
                if rule:
                    violations.append((row_seq, column, rule))
        return violations

    def _as_sent(self, column):
        name = next((name for name in self.names if name.lower() == column), None)
        return None if name is None else [record.get(name) for record in self.records]

    @cached_property
    def findings(self):
        """Return the combined validation error message and the warning. Either may be None."""
        errors, warning = [], None
        flags = self._as_sent("flag")
        if flags is None:
            errors.append("Missing FLAG column")
        elif any(flag not in ("A", "O", "D") for flag in flags):
            errors.append("Invalid FLAG values found. Only A/O/D allowed.")
        delete_count = (flags or []).count("D")
        row_count = len(self.records)
        if Fraction(delete_count, row_count) > Fraction(2, 5):
            ratio_text = f"{delete_count}/{row_count} rows ({round(Fraction(100 * delete_count, row_count))}%)"
            if row_count > 50:
                errors.append(f"Mass delete blocked: {ratio_text}")
            else:
                warning = f"High delete ratio in small batch: {ratio_text}"
        for column in self.feed.key:
            values = self._as_sent(column)
            if values is None:
                errors.append(f"Missing primary key column: {column}")
            elif any(value is None for value in values):
                errors.append(f"Null values found in primary key column: {column}")
        return "; ".join(errors) or None, warning

    @property
    def is_valid(self):
        return self.shape == "rows" and not self.findings[0] and not self.violations
