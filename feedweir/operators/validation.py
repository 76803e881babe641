"""Validate a payload's change flags, delete ratio and primary keys. Any error rejects the whole payload.

Checks run on the raw values. Column name matching is case-insensitive but whitespace-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.functions.binding import with_columns_evaluated_once
from feedweir.functions.json import is_json_null
from feedweir.functions.sql import Sql, is_one_of, quoted, text_literal
from feedweir.functions.text import CHANGE_FLAGS, DELETE_FLAG, normalize_name
from feedweir.operators.fields import field_values, index_of, lookup_table_metadata
from feedweir.registry import FLAG, Registry
from feedweir.settings import MASS_DELETE_PERCENT, MASS_DELETE_ROWS

# Validation messages. They are stored in the ledger, where operators search for them.
MISSING_FLAG = "Missing FLAG column"
INVALID_FLAG = "Invalid FLAG values found. Only A/O/D allowed."
MASS_DELETE_BLOCKED = "Mass delete blocked: %d/%d rows (%d%%)"
MASS_DELETE_ALLOWED = "Mass delete detected: %d/%d rows (%d%%)"
SMALL_BATCH_DELETES = "High delete ratio in small batch: %d/%d rows (%d%%)"
MISSING_KEY = "Missing primary key column: %s"
NULL_KEY = "Null values found in primary key column: %s"


def has_high_delete_ratio(delete_count: Sql, total_count: Sql) -> Sql:
    """Check whether the delete ratio exceeds the threshold. Decimals keep the comparison exact and avoid overflow."""
    return f"({delete_count} * 100BD > {total_count} * {MASS_DELETE_PERCENT}BD)"


def is_mass_delete(delete_count: Sql, total_count: Sql) -> Sql:
    """Check for a high delete ratio in a batch large enough for the ratio to be significant."""
    return f"({total_count} > {MASS_DELETE_ROWS} AND {has_high_delete_ratio(delete_count, total_count)})"


def delete_percent(delete_count: Sql, total_count: Sql) -> Sql:
    """Return the delete ratio as an integer percentage, rounding half to even."""
    return f"CAST(bround({delete_count} * 100D / {total_count}) AS int)"


def _delete_message_expr(template: str) -> Sql:
    return f"format_string('{template}', deletes, total, {delete_percent('deletes', 'total')})"


def with_validation_results(
    payloads: DataFrame, registry: Registry, allow_mass_delete: bool = False
) -> DataFrame:
    """Add `errors` and `warning`, each null if there are none. Requires `records`, `names` and `meanings`."""
    key_columns = lookup_table_metadata(
        registry, lambda spec: spec.key, "array<string>"
    )
    is_unpadded_or_alias = (
        f"lower(name) = meaning OR {normalize_name('name')} <> meaning"
    )
    recognized_names = f"zip_with(names, meanings, (name, meaning) -> if({is_unpadded_or_alias}, meaning, NULL))"
    with_field_indexes = with_columns_evaluated_once(
        with_columns_evaluated_once(payloads, recognized=recognized_names),
        flag_field=index_of("recognized", text_literal(FLAG)),
        key_fields=f"transform({key_columns}, key -> {index_of('recognized', 'key')})",
        total="array_size(records)",
    )
    flags = (
        f"if(flag_field < 0, NULL, CAST({field_values('flag_field')} AS array<string>))"
    )
    flag_error = f"""
        CASE WHEN flag_field < 0 THEN '{MISSING_FLAG}'
             WHEN exists({flags}, sent -> {is_one_of('sent', CHANGE_FLAGS)} IS NOT TRUE) THEN '{INVALID_FLAG}' END"""
    key_error = f"""
        CASE WHEN field < 0 THEN format_string('{MISSING_KEY}', key)
             WHEN exists({field_values('field')}, sent -> {is_json_null('sent')})
             THEN format_string('{NULL_KEY}', key) END"""
    checked = with_columns_evaluated_once(
        with_field_indexes,
        flag_error=flag_error,
        key_errors=f"zip_with({key_columns}, key_fields, (key, field) -> {key_error})",
        deletes=f"array_size(filter({flags}, sent -> sent = '{DELETE_FLAG}'))",
    )

    mass_delete = is_mass_delete("deletes", "total")
    mass_delete_error = (
        "NULL" if allow_mass_delete else _delete_message_expr(MASS_DELETE_BLOCKED)
    )
    mass_delete_warning = (
        _delete_message_expr(MASS_DELETE_ALLOWED) if allow_mass_delete else "NULL"
    )
    errors = f"nullif(concat_ws('; ', flag_error, if({mass_delete}, {mass_delete_error}, NULL), key_errors), '')"
    warning = f"""
        CASE WHEN {mass_delete} THEN {mass_delete_warning}
             WHEN {has_high_delete_ratio('deletes', 'total')} THEN {_delete_message_expr(SMALL_BATCH_DELETES)} END"""
    return checked.selectExpr(
        *map(quoted, payloads.columns), f"{errors} AS errors", f"{warning} AS warning"
    )
