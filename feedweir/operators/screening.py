"""Assign a status to each delivery. Payloads are validated in a single pass that retains what downstream steps need."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from feedweir.functions import status
from feedweir.functions.binding import with_columns_evaluated_once
from feedweir.functions.json import canonical_json, parses_exactly, with_numbers_quoted
from feedweir.functions.sql import Sql, quoted, text_literal
from feedweir.operators.fields import with_source_indexes
from feedweir.operators.joins import broadcast_if_small
from feedweir.operators.ordered import OrderedGroups, last_before
from feedweir.operators.parents import (
    LINK_COLUMNS,
    ParentStates,
    with_foreign_key_links,
)
from feedweir.operators.payloads import (
    has_response_body,
    shape,
    with_records,
    with_table_name,
)
from feedweir.operators.staging import explode_staged_rows, with_converted_columns
from feedweir.operators.validation import with_validation_results
from feedweir.registry import Registry
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import pin

RESULT_COLUMNS = ("status", "failed_step", "error_message")
IS_SUCCESS = f"status = '{status.SUCCESS}'"


def result_expr(
    run_status: str,
    failed_step: str | None = None,
    message: str | None = None,
    *format_args: Sql,
) -> Sql:
    """Build a struct of `RESULT_COLUMNS`. `format_args` fill the placeholders in `message`."""
    field_exprs = [
        "CAST(NULL AS string)" if value is None else text_literal(value)
        for value in (run_status, failed_step, message)
    ]
    if format_args:
        field_exprs[-1] = f"format_string({field_exprs[-1]}, {', '.join(format_args)})"
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in zip(RESULT_COLUMNS, field_exprs, strict=True))})"


def override_result(runs: DataFrame, condition: Sql, new_result: Sql) -> DataFrame:
    """Overwrite the result columns with `new_result` for runs that match `condition`."""
    return runs.withColumns(
        {
            name: F.expr(f"if({condition}, {new_result}.{name}, {name})")
            for name in RESULT_COLUMNS
        }
    )


def request_result_expr(settings: Settings = DEFAULTS) -> Sql:
    """Build the result for a delivery with no payload to process, or null if it has one. Requires `table_name`."""
    max_attempts = settings.fetch_tries
    table_not_found = result_expr(
        status.TABLE_NOT_FOUND, None, "No stored table for feed %s", "feed_name"
    )
    request_failed = result_expr(
        status.FAILED, "fetch", "The request failed: %s", "error"
    )
    no_response = result_expr(
        status.FAILED, "fetch", f"No answer in {max_attempts} tries"
    )
    api_error = result_expr(
        status.API_ERROR, None, "The source answered HTTP %d", "http_status"
    )
    unexpected_status = result_expr(
        status.FAILED, "fetch", "Unexpected HTTP status %d", "http_status"
    )
    return f"""
        CASE WHEN table_name IS NULL THEN {table_not_found}
             WHEN error IS NOT NULL THEN {request_failed}
             WHEN size(faults) >= {max_attempts} OR http_status IS NULL THEN {no_response}
             WHEN http_status = 204 THEN {result_expr(status.NO_CONTENT)}
             WHEN http_status IN (403, 404) THEN {api_error}
             WHEN http_status <> 200 THEN {unexpected_status} END"""


def _payload_result_expr() -> Sql:
    constraint_failure = result_expr(
        status.FAILED,
        "constraint",
        "Constraints violated: %s",
        "array_join(violations, ', ')",
    )
    return f"""
        CASE WHEN shape = 'broken' THEN {result_expr(status.FAILED, 'parse', 'The body is not JSON')}
             WHEN shape = 'empty' THEN {result_expr(status.EMPTY)}
             WHEN shape = 'malformed' THEN {result_expr(status.FAILED, 'shape', 'Table is not an array of objects')}
             WHEN errors IS NOT NULL THEN {result_expr(status.FAILED, 'validation', '%s', 'errors')}
             WHEN size(violations) > 0 THEN {constraint_failure}
             ELSE {result_expr(status.SUCCESS)} END"""


def _validate(
    payloads: DataFrame,
    registry: Registry,
    settings: Settings,
    hashed: bool,
    result_sql: Sql,
) -> DataFrame:
    scanned = with_columns_evaluated_once(
        payloads, body_is_exact=parses_exactly("body")
    )
    parsed = with_records(scanned, partial(with_numbers_quoted, exact="body_is_exact"))
    canonical = canonical_json("body", exact="body_is_exact")
    if hashed:
        parsed = with_columns_evaluated_once(parsed, canonical=canonical)
        canonical = "canonical"
    payload_hash = "sha2(canonical, 256)" if hashed else "CAST(NULL AS string)"
    with_shape = with_columns_evaluated_once(
        parsed, shape=shape(canonical), payload_hash=payload_hash
    )
    validated = with_validation_results(
        with_source_indexes(with_shape, registry), registry, settings.allow_mass_delete
    )
    with_valid_sources = validated.withColumn(
        "sources", F.expr("if(errors IS NULL, sources, NULL)")
    )
    results = with_columns_evaluated_once(
        with_converted_columns(with_valid_sources, registry), verdict=result_sql
    )
    return results.selectExpr(
        *(quoted(name) for name in payloads.columns if name != "body"),
        "verdict.*",
        "warning",
        "payload_hash",
        f"if(verdict.{IS_SUCCESS}, size(records), 0) AS row_count",
        f"if(verdict.{IS_SUCCESS}, converted, NULL) AS converted",
    )


def validate_payloads(
    payloads: DataFrame, registry: Registry, settings: Settings = DEFAULTS
) -> DataFrame:
    """Independently validate the `body` of each payload that maps to a stored table.

    Replaces `body` with `table_name`, `RESULT_COLUMNS`, `warning` and, for valid payloads,
    `row_count` and the `converted` columns.
    """
    matched_payloads = with_table_name(payloads, registry).filter(
        "table_name IS NOT NULL"
    )
    return _validate(
        matched_payloads, registry, settings, False, _payload_result_expr()
    )


def screen_deliveries(
    deliveries: DataFrame,
    registry: Registry,
    settings: Settings = DEFAULTS,
    hashed: bool = True,
) -> DataFrame:
    """Like `validate_payloads`, but also covers deliveries without a payload. Computes `payload_hash` if `hashed`."""
    with_table = with_table_name(deliveries, registry)
    usable_body = when(
        isnotnull("table_name") & has_response_body(settings.fetch_tries), col("body")
    )
    result_sql = f"coalesce({request_result_expr(settings)}, {_payload_result_expr()})"
    return _validate(
        with_table.withColumn("body", usable_body),
        registry,
        settings,
        hashed,
        result_sql,
    ).drop("faults")


def count_converted_rows(screened: DataFrame) -> int:
    """Return the total number of rows in the payloads that passed screening."""
    return screened.selectExpr("coalesce(sum(row_count), 0)").first()[0]


def reject_foreign_key_violations(runs: DataFrame, violations: DataFrame) -> DataFrame:
    """Fail otherwise successful deliveries that violate a foreign key. `violations` holds their `delivery_id` and links."""
    first_violations = violations.groupBy("delivery_id").agg(
        F.min(concat_ws(" ", *LINK_COLUMNS)).alias("breach")
    )
    # A parent row can only be deleted by a payload for the parent table itself.
    reason = """if(startswith(breach, table_name || ' '),
        'deletes a parent that has children', 'names an unknown parent')"""
    failure = result_expr(
        status.FAILED, "reference", "The payload %s: %s", reason, "breach"
    )
    joined = runs.join(broadcast_if_small(pin(first_violations)), "delivery_id", "left")
    return override_result(
        joined, f"breach IS NOT NULL AND {IS_SUCCESS}", failure
    ).drop("breach")


def skip_unchanged_payloads(
    runs: DataFrame, by_feed: OrderedGroups, initial_hash: str = "NULL"
) -> DataFrame:
    """Skip payloads identical to their feed's last valid one. `initial_hash` is SQL for the hash before the first run.

    A valid payload is either merged or identical to the last merged one, so comparing against the previous
    valid payload, skipped or not, is equivalent to processing the deliveries sequentially.
    """
    with_previous_hash = by_feed.scan(
        runs, last_good=last_before(f"if({IS_SUCCESS}, payload_hash, NULL)")
    )
    is_unchanged = (
        f"status IS NOT NULL AND payload_hash = coalesce(last_good, {initial_hash})"
    )
    return override_result(
        with_previous_hash, is_unchanged, result_expr(status.SKIPPED_SAME_DATA)
    ).drop("last_good")


def classify_deliveries(
    screened: DataFrame, parents: ParentStates, registry: Registry
) -> DataFrame:
    """Assign final results to the output of `screen_deliveries`, in arrival order, against a fixed table snapshot.

    `screened` is read several times and should be materialized.
    """
    by_feed = OrderedGroups(["feed_name"], ["received_at", "delivery_id"])
    runs = by_feed.split(screened.drop("converted"), screened.count())
    if parents.checked:
        rows = explode_staged_rows(
            screened.filter(col("table_name").isin(parents.checked)),
            registry,
            "delivery_id",
        )
        runs = reject_foreign_key_violations(
            runs,
            parents.breaches(with_foreign_key_links(rows, registry), "delivery_id"),
        )
    return skip_unchanged_payloads(runs, by_feed).drop(by_feed.slice_column)
