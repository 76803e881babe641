"""Expressions for normalizing whitespace, field names and change flags."""

from __future__ import annotations

from feedweir.functions.sql import Sql, is_one_of, text_literal

# The characters with Unicode's White_Space property. By default, Spark's trim removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Change flags: A adds, O overwrites (both are upserts) and D deletes.
UPSERT_FLAGS = ("A", "O")
DELETE_FLAG = "D"
CHANGE_FLAGS = (*UPSERT_FLAGS, DELETE_FLAG)
DEFAULT_FLAG = "O"


def strip_whitespace(text: Sql) -> Sql:
    return f"btrim({text}, {text_literal(WHITESPACE)})"


def is_blank(text: Sql) -> Sql:
    """Check for empty or whitespace-only text. Trimming is slow, so text starting with visible ASCII skips it."""
    return f"(({text} < '!' OR {text} > '~') AND {strip_whitespace(text)} = '')"


def blank_to_null(text: Sql) -> Sql:
    """Replace blank text with null, leaving other values untrimmed."""
    return f"if({is_blank(text)}, NULL, {text})"


def normalize_name(name: Sql) -> Sql:
    """Trim and lowercase a field name for matching against columns. Inner spaces are preserved."""
    return f"lower({strip_whitespace(name)})"


def clean_flag(flag: Sql) -> Sql:
    """Trim and uppercase a flag, returning null if blank. Nearly all flags are already clean and take the fast path."""
    return f"if({is_one_of(flag, CHANGE_FLAGS)}, {flag}, nullif(upper({strip_whitespace(flag)}), ''))"


def default_if_empty(text: Sql, default: str) -> Sql:
    """Replace null or empty text with `default`."""
    return f"if({text} <> '', {text}, {text_literal(default)})"
