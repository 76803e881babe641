"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as Python workers require."""
    return make_valid_utf8(coalesce(text, lit("")))


def pack_row(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct so they cannot collide with the operator's own `columns`."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Restore the columns packed by `pack_row` and add `columns`, replacing any with the same name."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_cols
            | {name.lower(): value.alias(name) for name, value in columns.items()}
        ).values()
    )


def identity(id_col: str, text_col: str) -> Column:
    """Build a key that sorts documents by ID, nulls last, and distinguishes duplicate IDs by text hash."""
    return struct(
        isnull(id_col).alias("no_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )
