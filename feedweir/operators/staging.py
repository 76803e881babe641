"""Staged rows: the intermediate schema that all tables share between payload parsing and merging.

A staged row has `table_name` and two arrays in table column order: `cells`, the values as safely castable
strings, and `supplied`, which distinguishes an omitted column from an explicit null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from feedweir.functions.binding import with_columns_evaluated_once
from feedweir.functions.coerce import (
    first_violated_constraint,
    castable_text,
    dispatch_by_type,
)
from feedweir.functions.json import is_json_null
from feedweir.functions.sql import Sql, quoted, text_literal
from feedweir.functions.text import DEFAULT_FLAG, clean_flag
from feedweir.operators.fields import (
    data_types,
    field_values,
    raw_text,
    raw_texts,
    table_columns,
    with_source_indexes,
)
from feedweir.registry import FLAG, Registry, TableSpec


def with_converted_columns(payloads: DataFrame, registry: Registry) -> DataFrame:
    """Convert the `records` of payloads that have `sources`, one column at a time.

    Adds `converted`: for each table column, its cells in row order, or null if it was not supplied. Also adds
    `violations`: the violated constraints, each formatted as "column rule".
    """

    def convert_values(data_type: str) -> Sql:
        return f"transform(sent, text -> {castable_text('text', data_type)})"

    columns = table_columns(registry)
    extract_expr = (
        f"if(source < 0, NULL, {raw_texts(field_values('source'), 'target')})"
    )
    convert_expr = f"if(sent IS NULL, NULL, {dispatch_by_type('target', data_types(registry), convert_values)})"
    violated_rules = f"zip_with(texts[i], converted[i], (text, value) -> {first_violated_constraint('text', 'value', 'target')})"
    # Fast path: most columns have no length limit and convert losslessly, which one array comparison confirms.
    # Cells are never empty strings, so array_contains(..., '') returns null only if some cell is null.
    no_null_key = "(NOT target.is_key OR array_contains(converted[i], '') IS NOT NULL)"
    is_trivially_valid = f"texts[i] IS NULL OR (target.max_length IS NULL AND texts[i] = converted[i] AND {no_null_key})"
    violation_expr = f"if({is_trivially_valid}, NULL, concat(target.name, ' ', array_min({violated_rules})))"

    payloads = with_columns_evaluated_once(
        payloads,
        texts=f"zip_with(sources, {columns}, (source, target) -> {extract_expr})",
    )
    payloads = with_columns_evaluated_once(
        payloads,
        converted=f"zip_with(texts, {columns}, (sent, target) -> {convert_expr})",
    )
    payloads = with_columns_evaluated_once(
        payloads,
        violations=f"array_compact(transform({columns}, (target, i) -> {violation_expr}))",
    )
    return payloads.drop("texts")


def stage_single_records(rows: DataFrame, registry: Registry) -> DataFrame:
    """Convert rows with one `record` each into staged rows, adding their constraint `violations`."""
    columns = table_columns(registry)
    values = "transform(sources, source -> get(map_values(record), source))"
    extract_expr = f"if({is_json_null('sent')}, NULL, {raw_text('sent', 'target')})"
    convert_expr = f"if(text IS NULL, NULL, {dispatch_by_type('target', data_types(registry), partial(castable_text, 'text'))})"
    violated_rule = first_violated_constraint("texts[i]", "cells[i]", "target")
    violations_expr = f"array_compact(transform({columns}, (target, i) -> concat(target.name, ' ', {violated_rule})))"

    staged = with_source_indexes(rows, registry, names="map_keys(record)")
    staged = with_columns_evaluated_once(
        staged, texts=f"zip_with({values}, {columns}, (sent, target) -> {extract_expr})"
    )
    staged = with_columns_evaluated_once(
        staged, cells=f"zip_with(texts, {columns}, (text, target) -> {convert_expr})"
    )
    staged = with_columns_evaluated_once(
        staged, supplied="transform(sources, it -> it >= 0)", violations=violations_expr
    )
    return with_flags(staged.drop("names", "meanings", "sources", "texts"), registry)


def per_table_expr(
    specs: Iterable[TableSpec],
    build_expr: Callable[[TableSpec], Sql],
    otherwise: Sql = "NULL",
) -> Sql:
    """Build a CASE expression on `table_name` with one `build_expr` branch per table."""
    cases = " ".join(
        f"WHEN {text_literal(spec.name)} THEN {build_expr(spec)}" for spec in specs
    )
    return f"CASE table_name {cases} ELSE {otherwise} END" if cases else otherwise


def cell_expr(spec: TableSpec, name: str) -> Sql:
    """Cast one cell of a staged row to its column type. Must not throw when evaluated on another table's row."""
    return f"TRY_CAST(get(cells, {spec.position(name)}) AS {spec.type_of(name)})"


def with_flags(staged: DataFrame, registry: Registry) -> DataFrame:
    """Add the raw `sent_flag` and the normalized `flag`. Rows without a flag column default to overwrite."""
    flag_index = per_table_expr(
        registry.tables.values(), lambda spec: str(spec.position(FLAG))
    )
    flag = (
        f"if(get(supplied, {flag_index}), {clean_flag('sent_flag')}, '{DEFAULT_FLAG}')"
    )
    return staged.selectExpr("*", f"get(cells, {flag_index}) AS sent_flag").selectExpr(
        "*", f"{flag} AS {FLAG}"
    )


def explode_staged_rows(
    payloads: DataFrame, registry: Registry, *keep: str
) -> DataFrame:
    """Explode each payload's `row_count` converted records into staged rows with flags and `row_seq`."""
    transposed = "transform(sequence(0, row_count - 1), place -> transform(converted, cells -> get(cells, place)))"
    rows = (
        with_columns_evaluated_once(
            payloads.filter("row_count > 0"),
            supplied="transform(converted, cells -> cells IS NOT NULL)",
        )
        .selectExpr(
            *keep,
            "table_name",
            "supplied",
            f"posexplode({transposed}) AS (place, cells)",
        )
        .selectExpr(
            *keep, "table_name", "supplied", "CAST(place AS bigint) AS row_seq", "cells"
        )
    )
    return with_flags(rows, registry)


def count_rows_per_table(staged: DataFrame) -> dict[str, int]:
    """Count staged rows per table. Safe to collect because the registry bounds the number of tables."""
    return dict(staged.groupBy("table_name").count().collect())


def typed_rows(staged: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """Return one table's staged rows cast to the table schema, with the normalized flag."""
    columns = (
        FLAG if name == FLAG else f"{cell_expr(spec, name)} AS {quoted(name)}"
        for name in spec.column_names
    )
    return staged.filter(col("table_name") == spec.name).selectExpr(*keep, *columns)


def keyed_rows(staged: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """Return one table's staged rows with only the key columns cast; other values stay in `cells`."""
    key_columns = (f"{cell_expr(spec, name)} AS {quoted(name)}" for name in spec.key)
    return staged.filter(col("table_name") == spec.name).selectExpr(
        *keep, *key_columns, FLAG, "cells"
    )


def pack_cells(spec: TableSpec) -> Column:
    """Pack a row's table columns into a `cells` array of strings."""
    return expr(
        f"array({', '.join(f'CAST({quoted(name)} AS string)' for name in spec.column_names)})"
    )
