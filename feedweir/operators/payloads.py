"""Parsing of payloads: JSON bodies of the form `{"Table": [{...}, ...]}`.

A payload is one row with a `body`. It is processed within that row, using a single query plan for all feeds,
so payloads are never shuffled by feed and the plan does not grow with table width.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, when

from feedweir.functions.binding import let, with_columns_evaluated_once
from feedweir.functions.json import (
    RECORD_TYPE,
    canonical_json,
    get_field_ignore_case,
    fingerprint,
    is_json_null,
    parse_json_strict,
    string_value,
    with_numbers_marked,
    with_numbers_quoted,
    strip_number_markers,
)
from feedweir.functions.sql import Sql, is_one_of, text_literal
from feedweir.operators.joins import lookup
from feedweir.registry import FLAG, Registry
from feedweir.settings import DEFAULTS
from feedweir.sources.scratch import pin

# Canonical JSON values that mean the source published no data.
_EMPTY_JSON_VALUES = ("null", "false", "0", '""', "[]", "{}")

# Expressions over `records`: whether any record has a field, and the distinct field names in first-seen order.
HAS_ROWS: Sql = "coalesce(exists(records, record -> size(record) > 0), false)"
FIELD_NAMES: Sql = (
    "array_distinct(flatten(transform(records, record -> map_keys(record))))"
)


def has_response_body(max_attempts: int = DEFAULTS.fetch_tries) -> Column:
    """Check whether the source returned a body within `max_attempts`."""
    return expr(f"http_status = 200 AND size(faults) < {max_attempts}")


def matches_tables(*table_names: str) -> Column:
    """Check whether `feed_name` matches one of the tables, ignoring case but not whitespace."""
    return lower("feed_name").isin(*table_names)


def with_table_name(df: DataFrame, registry: Registry) -> DataFrame:
    """Add `table_name`: the stored table matching `feed_name`, or null if there is none."""
    return df.withColumn(
        "table_name", when(matches_tables(*registry.tables), lower("feed_name"))
    )


def with_records(
    payloads: DataFrame, exact: Callable[[Sql], Sql] = with_numbers_quoted
) -> DataFrame:
    """Parse the body's `Table` into `records`, which is null unless `Table` is an array containing only objects.

    `exact` rewrites the body before parsing to preserve numeric precision.
    """
    parsed_body = parse_json_strict(
        exact("body"), f"struct<Table: array<{RECORD_TYPE}>>"
    )
    objects_or_null = (
        "if(forall(elements, element -> element IS NOT NULL), elements, NULL)"
    )
    return with_columns_evaluated_once(
        payloads, records=let("elements", f"{parsed_body}.Table", objects_or_null)
    )


def shape(canonical_body: Sql) -> Sql:
    """Classify a payload as rows, empty, malformed or broken, based on `records` and its canonical JSON."""
    fallback_expr = f"CASE WHEN it IS NULL THEN 'broken' WHEN {is_one_of('it', _EMPTY_JSON_VALUES)} THEN 'empty' ELSE 'malformed' END"
    return f"""
        CASE WHEN {HAS_ROWS} THEN 'rows'
             WHEN records IS NOT NULL THEN 'empty'
             ELSE {let('it', canonical_body, fallback_expr)} END"""


def with_shape(payloads: DataFrame) -> DataFrame:
    """Add `shape`, `row_count` and `field_count`. Only bodies without rows are parsed a second time."""
    classified_df = with_columns_evaluated_once(
        with_records(payloads), shape=shape(canonical_json("body"))
    )
    return classified_df.selectExpr(
        "*",
        "if(shape = 'rows', size(records), 0L) AS row_count",
        f"if(shape = 'rows', size({FIELD_NAMES}), 0L) AS field_count",
    ).drop("records")


def parse_data_payloads(payloads: DataFrame, registry: Registry) -> DataFrame:
    """Return the payloads that contain rows for a stored table, replacing `body` with `records`."""
    matched_df = with_table_name(payloads, registry).filter("table_name IS NOT NULL")
    return with_records(matched_df).filter(HAS_ROWS).drop("body")


def explode_records(payloads: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record, with its position, field counts, raw flag and JSON text."""
    parsed_df = with_records(payloads, with_numbers_marked).filter(HAS_ROWS)
    exploded_df = parsed_df.selectExpr(
        *keep_cols, "posexplode(records) AS (place, record)"
    )
    extracted_df = with_columns_evaluated_once(
        exploded_df,
        sent_flag=get_field_ignore_case("record", text_literal(FLAG)),
        marked="to_json(record)",
    )
    return extracted_df.selectExpr(
        *keep_cols,
        "CAST(place AS bigint) AS row_seq",
        "size(record) AS field_count",
        f"size(filter(map_values(record), sent -> {is_json_null('sent')})) AS null_fields",
        f"{string_value('sent_flag')} AS flag_text",
        f"{strip_number_markers('marked')} AS row_json",
    )


def group_duplicate_payloads(deliveries_df: DataFrame) -> DataFrame:
    """Return each JSON body's `fingerprint`, the first delivery with an equal body, and the number of `copies`."""
    hashed_df = pin(
        deliveries_df.selectExpr("delivery_id", f"{fingerprint('body')} AS fingerprint")
    )
    hashed_df = hashed_df.filter("fingerprint IS NOT NULL")
    groups_df = hashed_df.groupBy("fingerprint").agg(
        F.min("delivery_id").alias("first_id"), count("*").alias("copies")
    )
    return lookup(
        hashed_df, pin(groups_df.filter("copies > 1")), ["fingerprint"]
    ).selectExpr(
        "delivery_id",
        "fingerprint",
        "coalesce(first_id, delivery_id) AS first_delivery_id",
        "coalesce(copies, 1) AS copies",
    )
