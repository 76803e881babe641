"""Helpers for safely quoting identifiers and literals in SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

# A Spark SQL expression string, as accepted by `expr`, `selectExpr` and `where`.
type Sql = str


def quoted(name: str) -> Sql:
    """Quote a column name that may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> Sql:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nested_literal(value: object, data_type: str) -> Sql:
    """Build a map, array or struct literal from plain Python values."""
    return f"from_json({text_literal(json.dumps(value))}, {text_literal(data_type)})"


def is_one_of(value: Sql, candidates: Iterable[str]) -> Sql:
    return f"({value} IN ({', '.join(map(text_literal, candidates))}))"


def matches(text: Sql, pattern: str) -> Sql:
    return f"({text} RLIKE {text_literal(pattern)})"
