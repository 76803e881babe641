"""Change tracking per key and batch, used for merge counts, audit history and snapshot comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
)

from feedweir.functions.sql import Sql, quoted
from feedweir.functions.text import DELETE_FLAG
from feedweir.operators.joins import get_latest_per_key
from feedweir.operators.merge import (
    IS_CHANGE,
    IS_DELETE,
    FLAG_PRECEDENCE,
    to_column_writes,
    key_is_complete,
    get_latest_writes,
)
from feedweir.operators.ordered import (
    OrderedGroups,
    max_before,
    last_before,
    next_value,
    sum_before,
)
from feedweir.registry import FLAG, TableSpec

_CHANGE_TYPE = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
_IS_STORED = "batch IS NULL"


def _ordered_groups_by_key(spec: TableSpec, *order_within_batch: str) -> OrderedGroups:
    return OrderedGroups(spec.key, ["batch", *order_within_batch])


def _aggregate_by_key_and_batch(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key and batch: whether the key was deleted, whether a row remains, and the values written.

    Rows with a null batch come from the stored table and write every column regardless of their flag.
    Written values are wrapped in an array to distinguish a written null from no write. Wrapping happens after
    the single shuffle, which is shared by the per-batch deduplication and the per-key window scan.
    """
    keys = [quoted(name) for name in _ordered_groups_by_key(spec).window_keys(rows)]
    precedence_window = Window.partitionBy(*keys, "batch").orderBy(
        expr(FLAG_PRECEDENCE).desc(), desc("row_seq")
    )
    batch_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deleted = expr(f"bool_or(if({_IS_STORED}, NULL, {IS_DELETE}))").over(batch_window)
    ranked = rows.repartition(*keys).withColumns(
        {"deleted": deleted, "final": row_number().over(precedence_window) == 1}
    )
    is_present = f"({_IS_STORED} OR NOT {IS_DELETE})"

    def write_expr(name: str) -> Sql:
        column = quoted(name)
        is_supplied = (
            is_present
            if name == FLAG
            else f"{is_present} AND ({_IS_STORED} OR supplied[{spec.position(name)}])"
        )
        null_write = f"array(CAST(NULL AS {spec.type_of(name)}))"
        return f"CASE WHEN {is_supplied} THEN array({column}) WHEN deleted THEN {null_write} END AS {column}"

    deduplicated = ranked.filter("final")
    return deduplicated.selectExpr(
        *keys,
        "batch",
        "deleted",
        f"{is_present} AS present",
        *map(write_expr, spec.non_key),
    )


def _trace_changes_in_slices(
    stored: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    max_group_size: int | None,
    change_rows: int | None,
) -> DataFrame:
    columns = [quoted(name) for name in spec.column_names]
    valid_changes = changes.filter(f"{IS_CHANGE} AND {key_is_complete(spec)}")
    incoming = valid_changes.select(*columns, "supplied", "batch", "row_seq")
    rows = incoming.unionByName(stored.select(*columns), allowMissingColumns=True)
    groups = _ordered_groups_by_key(spec)
    sliced = groups.split(
        rows,
        max_group_size,
        searched=rows.filter(f"NOT ({_IS_STORED})"),
        searched_rows=change_rows,
        thin=lambda hot_rows: get_latest_per_key(
            hot_rows, [*spec.key, "batch", FLAG], "row_seq"
        ),
    )
    events = _aggregate_by_key_and_batch(sliced, spec)
    previous = {name: quoted(f"earlier_{name}") for name in spec.non_key}
    scanned = groups.scan(
        events,
        was_present=last_before("present"),
        has_next=next_value("present IS NOT NULL"),
        **{f"earlier_{name}": last_before(quoted(name)) for name in spec.non_key},
    )
    before = ", ".join(
        f"{previous[name]}[0] AS {quoted(name)}" for name in spec.non_key
    )
    after = ", ".join(
        f"coalesce({quoted(name)}, {previous[name]})[0] AS {quoted(name)}"
        for name in spec.non_key
    )
    return scanned.selectExpr(
        *(
            quoted(name)
            for name in events.columns
            if name not in (*spec.non_key, "present")
        ),
        f"if(was_present, struct({before}), NULL) AS before",
        f"if(present, struct({after}), NULL) AS after",
        "has_next IS NULL AS is_final",
    )


def trace_changes(
    stored: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    max_group_size: int | None = None,
    change_rows: int | None = None,
) -> DataFrame:
    """Compute each key's state before and after every batch that touches it.

    Returns one row per key and batch, plus one with a null batch per stored row. `before` and `after` hold the
    non-key columns, or null if the row does not exist. `deleted` is true if the batch deleted the key, even
    if it then upserted it, and `is_final` marks each key's last row. `max_group_size` and `change_rows` are upper
    bounds on the changes per key and in total. They speed up hot key detection, which is skipped if they are small.
    """
    return _trace_changes_in_slices(
        stored, changes, spec, max_group_size, change_rows
    ).drop(_ordered_groups_by_key(spec).slice_column)


def effects(trace: DataFrame, spec: TableSpec) -> DataFrame:
    """Project a change trace to the columns needed by a load.

    `upserted` is true if the batch inserted the row, reinserted it after a delete, or changed its values.
    `growth` is the net change in row count. `final` is the key's final state, set only on its last row.
    """
    return trace.selectExpr(
        *map(quoted, spec.key),
        "batch",
        "after IS NOT NULL AND (deleted OR before IS DISTINCT FROM after) AS upserted",
        "CAST(after IS NOT NULL AS int) - CAST(before IS NOT NULL AS int) AS growth",
        "if(is_final, after, NULL) AS final",
    )


def final_rows(effects: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the final state of the traced rows, in the table's schema."""
    return (
        effects.filter("final IS NOT NULL")
        .select(*spec.key, "final.*")
        .select(*spec.column_names)
    )


def count_upserts_per_batch(
    effects: DataFrame, batch_column: str = "batch"
) -> DataFrame:
    """Compute `rows_upserted` and `table_growth` for each batch that touched a key."""
    per_batch = effects.filter(isnotnull(batch_column)).groupBy(batch_column)
    return per_batch.agg(
        count_if("upserted").alias("rows_upserted"),
        F.sum("growth").alias("table_growth"),
    )


def count_received_per_batch(
    routed_changes: DataFrame, batch_column: str = "batch"
) -> DataFrame:
    """Compute `rows_received`, `rows_deleted` and `rows_rejected` per batch; `parked` marks rejected changes."""
    return routed_changes.groupBy(batch_column).agg(
        count("*").alias("rows_received"),
        expr(f"count_if({IS_DELETE} AND NOT parked) AS rows_deleted"),
        count_if("parked").alias("rows_rejected"),
    )


def build_row_versions(
    stored: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    change_rows: int | None = None,
) -> DataFrame:
    """Build each key's history: one numbered version per batch that changed it, linked by `next_batch`."""
    trace = _trace_changes_in_slices(stored, changes, spec, None, change_rows)
    changed = trace.filter("batch IS NOT NULL AND before IS DISTINCT FROM after")
    versions = _ordered_groups_by_key(spec).scan(
        changed, earlier_versions=sum_before("1"), next_batch=next_value("batch")
    )
    return versions.selectExpr(
        "batch",
        *map(quoted, spec.key),
        "after.*",
        f"{_CHANGE_TYPE} AS change_type",
        "earlier_versions + 1 AS version",
        "next_batch",
    )


def compute_net_changes(
    stored: DataFrame, base_changes: DataFrame, new_changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Diff the table after `base_changes` against the table after both sets of changes.

    Only keys in `new_changes` can differ, so neither snapshot is built in full. The two sets may
    interleave in batch order.
    """
    keys = list(spec.key)
    joined = (
        get_latest_writes(to_column_writes(new_changes, spec), spec)
        .alias("second")
        .join(
            get_latest_writes(to_column_writes(base_changes, spec), spec).alias(
                "first"
            ),
            keys,
            "left",
        )
        .join(stored.withColumn("present", lit(True)).alias("old"), keys, "left")
    )

    def row_expr(write_template: str) -> Sql:
        def value_expr(name: str) -> Sql:
            latest_write = write_template.format(quoted(name))
            return f"if({latest_write} IS NULL, old.{quoted(name)}, {latest_write}.value) AS {quoted(name)}"

        is_present = f"coalesce({write_template.format(FLAG)}.value <> '{DELETE_FLAG}', old.present)"
        return f"if({is_present}, struct({', '.join(map(value_expr, spec.non_key))}), NULL)"

    before = row_expr("first.{0}")
    after = row_expr("greatest(first.{0}, second.{0})")
    return (
        joined.selectExpr(
            *map(quoted, keys), f"{before} AS before", f"{after} AS after"
        )
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            *map(quoted, keys),
            "coalesce(after, before) AS shown",
            f"{_CHANGE_TYPE} AS change_type",
        )
        .select(*keys, "shown.*", "change_type")
    )


def stale_overwrites(
    changes: DataFrame, spec: TableSpec, change_rows: int | None = None
) -> DataFrame:
    """Find batches that write a key with an older `requested_date` than an earlier batch did.

    Sorted by batch and date, a batch's last row for a key has its latest date, so any later date before that
    row comes from an earlier batch. A single window is enough. Tied rows are identical, so their order is irrelevant.
    """
    key_dates = changes.filter(f"{IS_CHANGE} AND {key_is_complete(spec)}").select(
        "batch", *spec.key, "requested_date"
    )
    groups = _ordered_groups_by_key(spec, "requested_date")
    sliced = groups.split(
        key_dates, searched_rows=change_rows, thin=lambda hot_rows: hot_rows.distinct()
    )
    scanned = groups.scan(
        sliced, newest_date=max_before("requested_date"), next_batch=next_value("batch")
    )
    last_per_batch = scanned.filter("batch IS DISTINCT FROM next_batch").drop(
        groups.slice_column, "next_batch"
    )
    stale = last_per_batch.filter("requested_date < newest_date")
    return stale.withColumn("days_behind", datediff("newest_date", "requested_date"))
