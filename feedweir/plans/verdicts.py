"""Validate deliveries against the current warehouse state and record rejected payloads."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedweir.functions.status import is_failed
from feedweir.operators.joins import broadcast_if_small, ensure_parallelism
from feedweir.operators.parents import ParentStates
from feedweir.operators.payloads import matches_tables
from feedweir.operators.screening import (
    IS_SUCCESS,
    classify_deliveries,
    screen_deliveries,
)
from feedweir.schemas import REFUSED_PAYLOADS
from feedweir.session import run_concurrently
from feedweir.settings import DEFAULTS, Settings
from feedweir.sources.scratch import Scratch, pin
from feedweir.sources.warehouse import Release, Warehouse


def evaluate_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each delivery's run with its final status. Only payload rows needed for foreign key checks are materialized."""
    registry = warehouse.registry
    fk_tables = [spec.name for spec in registry.key_checked]

    def validate() -> DataFrame:
        validated = screen_deliveries(
            ensure_parallelism(deliveries), registry, settings
        )
        return validated.withColumn(
            "converted", when(col("table_name").isin(fk_tables), col("converted"))
        )

    with Scratch(warehouse.spark) as scratch:
        return _validate_and_classify(warehouse, validate, registry.tables, scratch)[1]


def evaluate_table_deliveries(
    warehouse: Warehouse,
    table: str,
    deliveries: DataFrame,
    scratch: Scratch,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Return one table's validated deliveries, materialized in `scratch`, and their runs with final statuses."""
    table_deliveries = ensure_parallelism(deliveries.filter(matches_tables(table)))
    registry = warehouse.registry.only(table)
    return _validate_and_classify(
        warehouse,
        lambda: screen_deliveries(table_deliveries, registry, settings),
        [table],
        scratch,
    )


def _validate_and_classify(
    warehouse: Warehouse,
    validate: Callable[[], DataFrame],
    target_tables: Collection[str],
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    validated, parent_states = run_concurrently(
        warehouse.spark,
        lambda: scratch.keep(validate()),
        lambda: ParentStates(
            warehouse.stored_tables(), warehouse.registry, target_tables
        ),
    )
    return validated, pin(
        classify_deliveries(validated, parent_states, warehouse.registry)
    )


def get_accepted_payloads(
    validated: DataFrame, runs: DataFrame
) -> tuple[DataFrame, int]:
    """Return the deliveries to merge and their total row count, given the output of `evaluate_table_deliveries`."""
    successful_runs = runs.filter(IS_SUCCESS)
    payload_count, row_count = successful_runs.selectExpr(
        "count(*)", "coalesce(sum(row_count), 0)"
    ).first()
    return (
        validated.join(
            broadcast_if_small(successful_runs.select("delivery_id"), payload_count),
            "delivery_id",
            "left_semi",
        ),
        row_count,
    )


def record_rejected_payloads(
    release: Release, runs: DataFrame, origin: str, id_column: str
) -> None:
    """Append the failed `runs` and their errors to `REFUSED_PAYLOADS`."""
    failed_runs = runs.filter(is_failed())
    release.append(
        REFUSED_PAYLOADS,
        failed_runs.withColumns({"origin": lit(origin), "origin_id": col(id_column)}),
    )
