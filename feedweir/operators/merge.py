"""Merge any number of change batches into a keyed table in one pass.

A *change* is a row with the table's columns, a normalized `flag`, and

* `batch`: any orderable value; batches are applied in this order,
* `row_seq`: the row's position within the batch,
* `supplied`: for each table column, whether the batch includes it.

Within a batch, deletes apply first, then one upsert per key: O takes precedence over A, and ties go to the later row.
An upsert overwrites the supplied columns, even with null, and a delete writes null to every column. The result is
last-write-wins per key and column, which takes a single aggregation instead of one merge per batch.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from feedweir.functions.sql import Sql, quoted, text_literal
from feedweir.functions.text import CHANGE_FLAGS, DELETE_FLAG, UPSERT_FLAGS
from feedweir.operators.joins import (
    repartition_for_write,
    fits_broadcast,
    get_latest_per_key,
    lookup,
    upsert,
)
from feedweir.registry import FLAG, TableSpec

# SQL expressions over a normalized flag. Within a batch, changes apply in ascending FLAG_PRECEDENCE order.
IS_CHANGE = f"flag IN {CHANGE_FLAGS}"
IS_UPSERT = f"flag IN {UPSERT_FLAGS}"
IS_DELETE = f"flag = '{DELETE_FLAG}'"
FLAG_PRECEDENCE = "instr('DAO', flag)"


def key_is_complete(spec: TableSpec) -> Sql:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in spec.key)


def deduplicate_upserts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the highest-precedence upsert per batch and key. `contenders` is the count before deduplication."""
    keys = ["batch", *spec.key]
    non_key_columns = ", ".join(
        quoted(name) for name in changes.columns if name not in keys
    )
    return (
        changes.filter(f"{IS_UPSERT} AND {key_is_complete(spec)}")
        .groupBy(*keys)
        .agg(
            expr(
                f"max_by(struct({non_key_columns}), struct({FLAG_PRECEDENCE}, row_seq)) AS winner"
            ),
            count("*").alias("contenders"),
        )
        .select(*keys, "winner.*", "contenders")
    )


def get_latest_changes(
    changes: DataFrame, spec: TableSpec, batch_column: str = "batch"
) -> DataFrame:
    """Return the last change to apply for each key. Deletes are kept as tombstones."""
    valid_changes = changes.filter(f"{IS_CHANGE} AND {key_is_complete(spec)}")
    return get_latest_per_key(
        valid_changes, spec.key, batch_column, expr(FLAG_PRECEDENCE), "row_seq"
    )


def to_column_writes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert each change to its key plus a struct of write order and value per non-key column (null if unwritten)."""

    def write_expr(name: str) -> Sql:
        order_fields = f"batch, {FLAG_PRECEDENCE} AS precedence, row_seq"
        if name == FLAG:
            return f"struct({order_fields}, flag AS value) AS flag"
        write_struct = (
            f"struct({order_fields}, if({IS_DELETE}, NULL, {quoted(name)}) AS value)"
        )
        return f"if({IS_DELETE} OR supplied[{spec.position(name)}], {write_struct}, NULL) AS {quoted(name)}"

    valid_changes = changes.filter(f"{IS_CHANGE} AND {key_is_complete(spec)}")
    return valid_changes.selectExpr(
        *map(quoted, spec.key), *map(write_expr, spec.non_key)
    )


def get_latest_writes(writes: DataFrame, spec: TableSpec) -> DataFrame:
    """Reduce `to_column_writes` output to one row per key. Results can be unioned and reduced again in any order."""
    return writes.groupBy(*spec.key).agg(
        *(expr(f"max({quoted(name)}) AS {quoted(name)}") for name in spec.non_key)
    )


def apply_writes(stored: DataFrame, writes: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the result of `get_latest_writes` to the stored table."""

    def value_expr(name: str) -> Sql:
        column = quoted(name)
        return (
            column
            if name in spec.key
            else f"if(new.{column} IS NULL, old.{column}, new.{column}.value) AS {column}"
        )

    joined = stored.alias("old").join(writes.alias("new"), list(spec.key), "full")
    return joined.filter(f"new.flag.value IS DISTINCT FROM '{DELETE_FLAG}'").selectExpr(
        *map(value_expr, spec.column_names)
    )


def merge_changes(stored: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the stored table with all `changes` applied."""
    return apply_writes(
        stored, get_latest_writes(to_column_writes(changes, spec), spec), spec
    )


class SplitTable:
    """A table split into rows that the changes may affect (`touched`) and rows that they cannot.

    Untouched rows pass through without a shuffle if the table is bucketed, or if the upper bound `change_rows`
    allows the changed keys to be broadcast. Otherwise, or if the table is smaller than its changes,
    splitting costs more than it saves, so all rows count as touched unless `exact` is set.
    """

    def __init__(
        self,
        stored: DataFrame,
        changes: DataFrame,
        spec: TableSpec,
        change_rows: int,
        exact: bool = False,
    ):
        self._spec = spec
        keys = list(spec.key)
        changed_keys = changes.select(*keys)
        self._few_changes = not spec.buckets and fits_broadcast(
            changed_keys, change_rows
        )
        if spec.buckets:
            changed_keys = (
                changed_keys.distinct().repartition(spec.buckets, *keys).hint("merge")
            )
        elif self._few_changes and (exact or stored.count() > change_rows):
            changed_keys = broadcast(changed_keys)
        elif exact:
            changed_keys = changed_keys.distinct()
        else:
            self.touched = stored
            self._untouched = stored.limit(0)
            return
        self.touched = stored.join(changed_keys, keys, "left_semi")
        self._untouched = stored.join(changed_keys, keys, "left_anti")

    def rejoin(self, updated: DataFrame) -> DataFrame:
        """Return the full table with the touched rows replaced by `updated`, partitioned for the table's layout."""
        if self._spec.buckets:
            updated = updated.repartition(self._spec.buckets, *self._spec.key)
        elif not self._few_changes:
            updated = repartition_for_write(updated, self._spec.partition)
        return updated.unionByName(self._untouched)


def upsert_batch(
    stored: DataFrame, changes: DataFrame, spec: TableSpec, columns: Collection[str]
) -> DataFrame:
    """Apply the upserts of a single batch that supplies the flag and `columns`."""
    write_columns = [*spec.key, *columns, FLAG]
    upserts = deduplicate_upserts(
        changes.select("batch", "row_seq", *write_columns), spec
    )
    return upsert(stored, upserts.select(*write_columns), spec.key)


def delete_by_key(stored: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove the stored rows whose full key matches a delete in `changes`."""
    delete_keys = (
        changes.filter(f"{IS_DELETE} AND {key_is_complete(spec)}")
        .select(*spec.key)
        .distinct()
    )
    return stored.join(delete_keys, list(spec.key), "left_anti").select(
        *spec.column_names
    )


def insert_if_absent(
    stored: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add a row with null non-key columns for each upserted key that is missing from the table."""
    upsert_keys = (
        changes.filter(f"{IS_UPSERT} AND {key_is_complete(spec)}")
        .select(*spec.key)
        .distinct()
    )
    missing_keys = upsert_keys.join(
        stored.select(*spec.key), list(spec.key), "left_anti"
    )
    return stored.unionByName(missing_keys, allowMissingColumns=True)


def changed_rows(stored: DataFrame, upserts: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter deduplicated `upserts` to those that insert or change a row; add `change_type` and `changed_columns`."""

    def name_if_changed(name: str) -> Sql:
        is_supplied = "true" if name == FLAG else f"supplied[{spec.position(name)}]"
        return f"if({is_supplied} AND {quoted(name)} IS DISTINCT FROM {quoted(f'stored_{name}')}, {text_literal(name)}, NULL)"

    stored_columns = (
        f"{quoted(name)} AS {quoted(f'stored_{name}')}" for name in spec.non_key
    )
    joined = lookup(
        upserts,
        stored.selectExpr(*map(quoted, spec.key), "true AS is_stored", *stored_columns),
        spec.key,
    )
    compared = joined.selectExpr(
        *map(quoted, upserts.columns),
        "if(is_stored, 'update', 'insert') AS change_type",
        f"if(is_stored, concat_ws(',', {', '.join(map(name_if_changed, spec.non_key))}), NULL) AS changed_columns",
    )
    return compared.filter("changed_columns IS DISTINCT FROM ''")
