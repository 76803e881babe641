"""Merge changes into very wide tables by unpivoting them to one row per cell.

With an aggregate or window per column, Spark spends minutes on code generation and compilation for a table of
several hundred columns, most of which a payload does not supply. Unpivoting keeps the plan size independent of
the table width, and the work scales with the number of values actually supplied.

Changes use the `keyed_rows` format. Results have the same semantics as those of `feedweir.operators.history`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, when

from feedweir.functions.binding import complex_lit
from feedweir.functions.sql import Sql, quoted
from feedweir.operators.joins import lookup
from feedweir.operators.merge import IS_CHANGE, IS_DELETE, FLAG_PRECEDENCE, IS_UPSERT
from feedweir.operators.ordered import OrderedGroups, last_before, next_value
from feedweir.operators.staging import pack_cells
from feedweir.registry import FLAG, TableSpec

# Index of a sentinel cell that is non-null while the row exists.
_EXISTS_CELL_INDEX = -1
_EXISTS_CELL = f"struct({_EXISTS_CELL_INDEX} AS place, if(present, '', NULL) AS value)"


def _unpivot_cells(
    df: DataFrame, spec: TableSpec, condition: Sql, value_expr: Sql
) -> DataFrame:
    """Return one row per non-key cell that matches `condition`, plus one for the row's sentinel cell.

    `cell` holds the result of `value_expr`, and `compared` holds it normalized for equality checks.
    """
    key_indexes = ", ".join(str(spec.position(name)) for name in spec.key)
    cell_lambda = f"(cell, place) -> if(place NOT IN ({key_indexes}) AND ({condition}), struct(place AS place, {value_expr} AS value), NULL)"
    exploded = df.selectExpr(
        *map(quoted, spec.key),
        "batch",
        "deleted",
        "present",
        f"inline(array_append(array_compact(transform(cells, {cell_lambda})), {_EXISTS_CELL})) AS (place, cell)",
    )
    is_double = get(
        complex_lit(
            [column.data_type == "double" for column in spec.columns], "array<boolean>"
        ),
        "place",
    )
    normalized_double = expr("CAST(CAST(cell AS double) + 0D AS string)")
    return exploded.withColumn(
        "compared", when(is_double, normalized_double).otherwise(col("cell"))
    )


def effects(
    target: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    batch_count: int | None = None,
) -> DataFrame:
    """Return `upserted`, `growth` and `final` (the cells that no later batch overwrites) per key and batch."""
    deduplicated = (
        changes.filter(IS_CHANGE)
        .groupBy(*spec.key, "batch")
        .agg(
            expr(f"bool_or({IS_DELETE}) AS deleted"),
            expr(
                f"max_by(struct(flag, supplied, cells), struct({FLAG_PRECEDENCE}, row_seq)) AS winner"
            ),
        )
        .select(*spec.key, "batch", "deleted", "winner.*")
        .withColumn("present", expr(IS_UPSERT))
    )
    is_flag = f"place = {spec.position(FLAG)}"
    value_expr = f"if(present, if({is_flag}, flag, cell), NULL)"
    incoming_cells = _unpivot_cells(
        deduplicated, spec, f"deleted OR supplied[place] OR {is_flag}", value_expr
    )
    initial_rows = target.select(
        *spec.key, pack_cells(spec).alias("cells")
    ).withColumns(
        {
            "batch": lit(None).cast(changes.schema["batch"].dataType),
            "deleted": lit(False),
            "present": lit(True),
        }
    )

    by_cell = OrderedGroups([*spec.key, "place"], ["batch"])
    writes = by_cell.split(
        incoming_cells.unionByName(
            _unpivot_cells(initial_rows, spec, "cell IS NOT NULL", "cell")
        ),
        batch_count,
    )
    scanned = by_cell.scan(
        writes, before=last_before("array(compared)"), has_next=next_value("place")
    )
    return scanned.groupBy(*spec.key, "batch").agg(
        expr(
            "bool_or(present AND (deleted OR before[0] IS DISTINCT FROM compared)) AS upserted"
        ),
        expr(
            f"count_if(place = {_EXISTS_CELL_INDEX} AND present) - count_if(place = {_EXISTS_CELL_INDEX} AND before[0] = '') AS growth"
        ),
        expr(
            "collect_list(if(has_next IS NULL AND cell IS NOT NULL, struct(place, cell), NULL)) AS final"
        ),
    )


def final_rows(effects: DataFrame, spec: TableSpec) -> DataFrame:
    """Pivot the final cells back into the merged table. Each key has at most one final cell per column."""

    def column_expr(name: str) -> Sql:
        cast_expr = f"CAST(try_element_at(final, {spec.position(name)}) AS {spec.type_of(name)}) AS {quoted(name)}"
        return quoted(name) if name in spec.key else cast_expr

    by_key = effects.filter("size(final) > 0").groupBy(*spec.key)
    rows = by_key.agg(expr("map_from_entries(flatten(collect_list(final))) AS final"))
    return rows.selectExpr(*map(column_expr, spec.column_names))


def find_changed_cells(
    target: DataFrame, upserts: DataFrame, spec: TableSpec, data_type: str
) -> DataFrame:
    """Return one row per stored value of `data_type` that the deduplicated `upserts` would change."""
    column_names = [name for name in spec.non_key if spec.type_of(name) == data_type]
    array_columns = {
        "old_value": expr(f"array({', '.join(map(quoted, column_names))})"),
        "column_name": complex_lit(column_names, "array<string>"),
        "place": complex_lit(
            [spec.position(name) for name in column_names], "array<int>"
        ),
    }
    joined = lookup(
        upserts,
        target.selectExpr(*map(quoted, [*spec.key, *column_names])),
        spec.key,
        "inner",
    )
    cells = joined.withColumns(array_columns).selectExpr(
        "batch",
        *map(quoted, spec.key),
        f"""inline(transform(
            filter(arrays_zip(column_name, place, old_value), it -> supplied[it.place]),
            it -> struct(it.column_name, it.old_value, CAST(cells[it.place] AS {data_type}))
        )) AS (column_name, old_value, new_value)""",
    )
    return cells.filter("old_value IS DISTINCT FROM new_value")
