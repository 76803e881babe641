"""Warehouse setup and maintenance jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql.functions import inline

from feedweir.functions.binding import complex_lit, single_row_df
from feedweir.functions.coerce import is_supported_type
from feedweir.operators import quarantine
from feedweir.operators.fields import data_types
from feedweir.operators.joins import repartition_for_write
from feedweir.registry import (
    COMPANY_TABLE,
    ColumnSpec,
    Registry,
    TableSpec,
    UnknownName,
    read_feeds,
    registry_row,
)
from feedweir.schemas import CONTROL_TABLES, QUEUE, REGISTRY, SCHEMAS
from feedweir.session import run_concurrently
from feedweir.sources.warehouse import Warehouse


def register(
    warehouse: Warehouse, feeds: Iterable[TableSpec], owner: str = COMPANY_TABLE
) -> None:
    """Validate `feeds` and overwrite the registry with them.

    A feed that declares no columns keeps its registered schema, including length limits, or falls back to the
    schema of its seed table. Existing tables therefore do not need their columns declared.
    """
    registered_columns = {
        spec.name: spec.columns for spec in read_feeds(warehouse.read(REGISTRY))
    }

    def resolve_columns(spec: TableSpec) -> TableSpec:
        columns = spec.columns or registered_columns.get(spec.name, ())
        seed_path = warehouse.seed_path(spec.name)
        if not columns and seed_path:
            columns = tuple(
                ColumnSpec(*field)
                for field in warehouse.spark.read.parquet(seed_path).dtypes
            )
        return replace(spec, columns=columns)

    feeds = list(map(resolve_columns, feeds))
    if not any(spec.name == owner and spec.columns for spec in feeds):
        raise UnknownName(
            f"the columns of {owner} are not known: declare them, or give a seed folder with that table"
        )
    registry = Registry(feeds, owner)
    if unsupported := [
        data_type
        for data_type in data_types(registry)
        if not is_supported_type(data_type)
    ]:
        raise ValueError(f"feeds cannot carry values of type {', '.join(unsupported)}")
    rows = complex_lit(
        list(map(registry_row, registry.feeds)), f"array<struct<{SCHEMAS[REGISTRY]}>>"
    )
    with warehouse.release() as release:
        release.replace(REGISTRY, single_row_df(warehouse.spark).select(inline(rows)))
    warehouse.registry = registry


def migrate(warehouse: Warehouse) -> None:
    """Create missing control tables and migrate legacy queue entries. This operation is idempotent.

    The migrated queue is committed only if its row count is unchanged.
    """
    queue = warehouse.read(QUEUE)
    missing_tables = [
        name for name in CONTROL_TABLES if name != QUEUE and not warehouse.exists(name)
    ]
    with warehouse.release() as release:
        count_before, count_after, *_ = run_concurrently(
            warehouse.spark,
            queue.count,
            lambda: release.replace(QUEUE, quarantine.migrate(queue)).count(),
            *(
                partial(release.replace, name, warehouse.empty(name))
                for name in missing_tables
            ),
        )
        if count_before != count_after:
            raise RuntimeError(
                f"the queue has {count_before} entries, but {count_after} were written"
            )


def compact(warehouse: Warehouse, table: str) -> None:
    """Rewrite a table into well-sized files. Stored tables use the layout defined in the registry."""
    df = warehouse.read(table)
    spec = warehouse.registry.tables.get(table)
    with warehouse.release() as release:
        if spec:
            release.replace_keyed(
                spec, df if spec.buckets else repartition_for_write(df, spec.partition)
            )
        else:
            partition_by = warehouse.partitioned_by(table)
            repartitioned = (
                repartition_for_write(df, partition_by)
                if partition_by
                else df.hint("rebalance")
            )
            release.replace(table, repartitioned, partition_by=partition_by)


def set_table_layout(
    warehouse: Warehouse, table: str, **layout: int | str | None
) -> None:
    """Update a table's `buckets`, `partitions` or `partition_by` in the registry and rewrite it in the new layout."""
    registry = warehouse.registry
    updated_spec = replace(registry.table(table), **layout)
    register(
        warehouse,
        (updated_spec if spec.name == table else spec for spec in registry.feeds),
        registry.owner.name,
    )
    compact(warehouse, table)
