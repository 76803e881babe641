"""Isolate table failures so that a table that cannot be loaded does not block the others.

All feeds share one plan, so any error aborts them all. The load then identifies the failed tables and retries
without them. Their payloads are archived and recorded as FAILED, with the cause, and `resume` reruns them later.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2, when

from feedweir.functions import status
from feedweir.functions.sql import text_literal
from feedweir.functions.text import DELETE_FLAG
from feedweir.operators.payloads import matches_tables
from feedweir.operators.screening import (
    IS_SUCCESS,
    override_result,
    screen_deliveries,
    result_expr,
)
from feedweir.registry import FLAG, Registry
from feedweir.session import run_concurrently
from feedweir.settings import Settings
from feedweir.sources.warehouse import Warehouse

# Maps the name of each failed table to its error message.
type Broken = Mapping[str, str]

_JVM_ERROR_PREFIX = re.compile(r"An error occurred while calling \S+\s*: ")


class TableLoadError(Exception):
    """Raised when a load step for a single table fails."""

    def __init__(self, table: str, error: Exception):
        first_line = _JVM_ERROR_PREFIX.sub("", str(error)).strip().partition("\n")[0]
        super().__init__(
            f"{table} cannot be loaded: {first_line or type(error).__name__}"
        )
        self.table = table


@contextmanager
def blaming(table: str) -> Iterator[None]:
    """Re-raise any exception as a `TableLoadError` for `table`. Can also be used as a decorator."""
    try:
        yield
    except Exception as error:
        raise TableLoadError(table, error) from error


def find_failed_tables(
    error: Exception, warehouse: Warehouse, deliveries: DataFrame, settings: Settings
) -> Broken:
    """Return the tables that caused `error`, along with their child tables.

    If the error does not identify a table, each table is checked separately with a dry run.
    """
    registry = warehouse.registry

    def dry_run_table(name: str) -> TableLoadError | None:
        try:
            validated = screen_deliveries(
                deliveries.filter(matches_tables(name)), registry.only(name), settings
            )
            for df in (warehouse.read(name), validated):
                df.write.format("noop").mode("append").save()
        except Exception as cause:
            return TableLoadError(name, cause)
        return None

    if isinstance(error, TableLoadError):
        failures = [error]
    else:
        failures = run_concurrently(
            warehouse.spark, *(partial(dry_run_table, name) for name in registry.tables)
        )
    causes = {failure.table: str(failure) for failure in failures if failure}
    dependencies = (
        (spec.name, key.parent)
        for spec in registry.tables.values()
        for key in spec.foreign_keys
    )
    return {
        child: causes[parent] for child, parent in dependencies if parent in causes
    } | causes


def validate_with_failed_tables(
    failed_tables: Broken,
    deliveries: DataFrame,
    registry: Registry,
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate the deliveries, marking payloads for `failed_tables` as FAILED without parsing them.

    A payload that deletes from a failed table's parent also fails, since it cannot be checked for child rows.
    """
    if not failed_tables:
        return validate(deliveries)
    is_failed_table = matches_tables(*failed_tables)
    masked_columns = {
        "body": when(~is_failed_table, col("body")),
        "unread_hash": when(is_failed_table, sha2("body", 256)),
    }
    validated = validate(deliveries.withColumns(masked_columns))
    validated = validated.withColumn(
        "payload_hash", expr("if(failed_step = 'parse', unread_hash, payload_hash)")
    )

    cases = []
    for name, cause in failed_tables.items():
        cases.append(
            (f"table_name = {text_literal(name)} AND failed_step = 'parse'", cause)
        )
        for parent in (
            registry.tables[key.parent] for key in registry.tables[name].foreign_keys
        ):
            has_deletes = f"array_contains(get(converted, {parent.position(FLAG)}), '{DELETE_FLAG}')"
            cases.append(
                (
                    f"table_name = {text_literal(parent.name)} AND {IS_SUCCESS} AND {has_deletes}",
                    cause,
                )
            )
    cause = f"CASE {' '.join(f'WHEN {condition} THEN {text_literal(message)}' for condition, message in cases)} END"
    failure = result_expr(status.FAILED, "table", "%s", "cause")
    return override_result(
        validated.withColumn("cause", expr(cause)), "cause IS NOT NULL", failure
    ).drop("cause")
