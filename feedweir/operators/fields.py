"""Map payload fields to table columns, and audit the data lost in mapping and type conversion.

These operators expect payloads with `table_name` and `records` columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from feedweir.functions.binding import let, with_columns_evaluated_once
from feedweir.functions.coerce import (
    STRING_TYPE,
    first_violated_constraint,
    castable_text,
    dispatch_by_type,
)
from feedweir.functions.json import scalar_text
from feedweir.functions.sql import Sql, nested_literal
from feedweir.functions.text import is_blank, normalize_name
from feedweir.operators.payloads import FIELD_NAMES
from feedweir.registry import Registry, TableSpec


def lookup_table_metadata(
    registry: Registry, get_metadata: Callable[[TableSpec], object], data_type: str
) -> Sql:
    """Look up registry metadata of `data_type` for the row's table in a map literal."""
    metadata = {name: get_metadata(spec) for name, spec in registry.tables.items()}
    return f"try_element_at({nested_literal(metadata, f'map<string,{data_type}>')}, table_name)"


def column_names(registry: Registry) -> Sql:
    """Return the column names of the row's table, in schema order."""
    return lookup_table_metadata(
        registry, lambda spec: spec.column_names, "array<string>"
    )


def table_columns(registry: Registry) -> Sql:
    """Return the column definitions of the row's table, in schema order."""

    def describe_columns(spec: TableSpec) -> list[dict]:
        return [
            {**asdict(column), "is_key": column.name in spec.key}
            for column in spec.columns
        ]

    column_schema = (
        "struct<name: string, data_type: string, max_length: int, is_key: boolean>"
    )
    return lookup_table_metadata(registry, describe_columns, f"array<{column_schema}>")


def data_types(registry: Registry) -> list[str]:
    return sorted(
        {
            column.data_type
            for spec in registry.tables.values()
            for column in spec.columns
        }
    )


def with_column_mapping(
    payloads: DataFrame, registry: Registry, names: Sql = FIELD_NAMES
) -> DataFrame:
    """Add `names` (distinct field names in first-seen order) and `meanings` (the column name each maps to)."""
    aliases = lookup_table_metadata(
        registry, lambda spec: dict(spec.aliases) or None, "map<string,string>"
    )
    normalized = f"transform(names, name -> {normalize_name('name')})"
    aliased = f"transform({normalized}, name -> coalesce(try_element_at({aliases}, name), name))"
    return with_columns_evaluated_once(
        with_columns_evaluated_once(payloads, names=names),
        meanings=f"if({aliases} IS NULL, {normalized}, {aliased})",
    )


def index_of(array: Sql, value: Sql) -> Sql:
    """Return the zero-based index of the first occurrence of `value` in `array`, or -1 if not found."""
    return f"CAST(array_position({array}, {value}) AS int) - 1"


def with_source_indexes(
    payloads: DataFrame, registry: Registry, names: Sql = FIELD_NAMES
) -> DataFrame:
    """Apply `with_column_mapping` and add `sources`: the index in `names` of each column's source field, or -1.

    If several fields map to one column, the first seen is used for the whole payload, even in records that lack it.
    """
    columns = column_names(registry)
    matched_indexes = f"transform({columns}, name -> {index_of('meanings', 'name')})"
    source_indexes = (
        f"if(meanings = {columns}, sequence(0, size(meanings) - 1), {matched_indexes})"
    )
    return with_columns_evaluated_once(
        with_column_mapping(payloads, registry, names), sources=source_indexes
    )


def field_values(index: Sql) -> Sql:
    """Return each record's JSON value for the field at `index` in `names`, or null where the field is missing.

    Spark map lookups are linear scans. Most records share the same field order, so `index` is tried first.
    """
    value = f"if(get(map_keys(record), {index}) = name, map_values(record)[{index}], try_element_at(record, name))"
    return let("name", f"names[{index}]", f"transform(records, record -> {value})")


def raw_text(value: Sql, column: Sql) -> Sql:
    """Extract the text of a JSON value for conversion to the type of `column`.

    Only string columns would wrongly accept `true` or `{}`, so the JSON type is checked only for those.
    """
    return f"if({column}.data_type = '{STRING_TYPE}', {scalar_text(value)}, CAST({value} AS string))"


def raw_texts(values: Sql, column: Sql) -> Sql:
    """Return the `raw_text` of each value in an array."""
    scalars = f"transform({values}, sent -> {scalar_text('sent')})"
    return f"if({column}.data_type = '{STRING_TYPE}', {scalars}, CAST({values} AS array<string>))"


def classify_fields(
    payloads: DataFrame, registry: Registry, *keep_columns: str
) -> DataFrame:
    """Return one row per payload and field, with its position, column and `fate` (supplied, shadowed or unknown)."""
    classification = f"""
        CASE WHEN NOT array_contains({column_names(registry)}, column_name) THEN 'unknown'
             WHEN array_position(meanings, column_name) = position + 1 THEN 'supplied'
             ELSE 'shadowed' END"""
    return (
        with_column_mapping(payloads, registry)
        .selectExpr("*", "posexplode(names) AS (position, field_name)")
        .selectExpr("*", "meanings[position] AS column_name")
        .selectExpr(
            *keep_columns,
            "field_name",
            "position",
            "column_name",
            f"{classification} AS fate",
        )
    )


def supplied_cells(
    payloads: DataFrame, registry: Registry, *keep_columns: str
) -> DataFrame:
    """Explode payloads into one row per record and supplied column, with `column_name` and its definition, `target`.

    `sent` is the JSON value (null if the field is missing), `text` is its raw text and `value` is the castable text.
    """
    supplied = f"if(source < 0, NULL, struct(target AS target, {field_values('source')} AS sent_values))"
    columns = f"array_compact(zip_with(sources, {table_columns(registry)}, (source, target) -> {supplied}))"
    cells = (
        with_source_indexes(payloads, registry)
        .selectExpr(*keep_columns, f"inline({columns})")
        .selectExpr(*keep_columns, "target", "posexplode(sent_values) AS (place, sent)")
        .selectExpr(
            *keep_columns,
            "CAST(place AS bigint) AS row_seq",
            "target",
            "target.name AS column_name",
            "sent",
        )
    )
    cells_with_text = with_columns_evaluated_once(
        cells, text=raw_text("sent", "target")
    )
    return with_columns_evaluated_once(
        cells_with_text,
        value=dispatch_by_type(
            "target", data_types(registry), partial(castable_text, "text")
        ),
    )


def constraint_violations(cells: DataFrame, payload_id: str) -> DataFrame:
    """Count violations in `supplied_cells` per payload, column and rule, and report the first violating row."""
    return (
        with_columns_evaluated_once(
            cells, rule=first_violated_constraint("text", "value", "target")
        )
        .filter("rule IS NOT NULL")
        .groupBy(payload_id, "column_name", "rule")
        .agg(count("*").alias("bad_rows"), F.min("row_seq").alias("first_row_seq"))
    )


def count_conversion_outcomes(cells: DataFrame) -> DataFrame:
    """Count the absent, null, blank, lost and kept values in `supplied_cells` per table and column."""
    outcome_expr = f"""
        CASE WHEN value IS NOT NULL THEN 'kept'
             WHEN sent IS NULL THEN 'absent'
             WHEN is_variant_null(sent) THEN 'null'
             WHEN {is_blank('text')} THEN 'blank'
             ELSE 'lost' END"""
    counts = (
        expr(f"count_if(fate = '{outcome}') AS {outcome}_cells")
        for outcome in ("absent", "null", "blank", "lost", "kept")
    )
    per_column = with_columns_evaluated_once(cells, fate=outcome_expr).groupBy(
        "table_name", "column_name"
    )
    return per_column.agg(count("*").alias("cells"), *counts)


def dropped_fields(
    payloads: DataFrame, registry: Registry, payload_id: str
) -> DataFrame:
    """Summarize fields that are not in the table schema: payload, row and spelling counts, and date range."""
    mapped = with_column_mapping(payloads, registry)
    with_unknown = with_columns_evaluated_once(
        mapped, unknown=f"array_except(meanings, {column_names(registry)})"
    )
    unmapped_names = (
        "filter(names, (name, place) -> array_contains(unknown, meanings[place]))"
    )
    occurrences = (
        with_columns_evaluated_once(
            with_unknown.filter("size(unknown) > 0"), strangers=unmapped_names
        )
        .selectExpr(
            payload_id,
            "table_name",
            "requested_date",
            "strangers",
            "explode(records) AS record",
        )
        .selectExpr("*", "array_intersect(map_keys(record), strangers) AS in_record")
        .selectExpr(
            "*", f"transform(in_record, name -> {normalize_name('name')}) AS plain"
        )
        .selectExpr(
            payload_id,
            "table_name",
            "requested_date",
            "plain",
            "posexplode(in_record) AS (place, spelling)",
        )
        .selectExpr("*", "plain[place] AS field_name")
        .selectExpr(
            "*", "array_position(plain, field_name) = place + 1 AS first_in_row"
        )
    )
    return occurrences.groupBy("table_name", "field_name").agg(
        count_distinct(payload_id).alias("payloads"),
        count_if("first_in_row").alias("carrying_rows"),
        count_distinct("spelling").alias("spellings"),
        F.min("requested_date").alias("first_date"),
        F.max("requested_date").alias("last_date"),
    )
