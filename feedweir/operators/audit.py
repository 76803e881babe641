"""Audit stored tables against the constraints that a database would enforce but Parquet does not.

Loads already enforce these constraints. The audit is for tables from other sources, such as an import or a restore.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, inline

from feedweir.functions.sql import Sql, quoted, text_literal
from feedweir.operators.joins import union_all
from feedweir.operators.parents import StoredTables
from feedweir.registry import Registry, TableSpec

# (rule name, checked columns, violation predicate)
type _Check = tuple[str, str, Sql]


def _count_violations(
    df: DataFrame, spec: TableSpec, checks: list[_Check], weight: Sql = "1"
) -> DataFrame:
    """Count violations in a single pass, returning one row per check. Each input row counts as `weight` stored rows."""
    finding_exprs = (
        f"""struct({text_literal(spec.name)} AS table_name, '{rule}' AS rule, {text_literal(columns)} AS columns,
                   coalesce(sum({weight}), 0) AS checked_rows,
                   coalesce(sum({weight}) FILTER (WHERE {is_violation}), 0) AS bad_rows)"""
        for rule, columns, is_violation in checks
    )
    return df.selectExpr(f"array({', '.join(finding_exprs)}) AS findings").select(
        inline("findings")
    )


def _audit_table(
    spec: TableSpec, tables: StoredTables, registry: Registry
) -> Iterator[DataFrame]:
    df = tables[spec.name]
    row_count = count("*").alias("copies")
    null_key_checks = [
        ("null_key", name, f"{quoted(name)} IS NULL") for name in spec.key
    ]
    bounded_columns = [
        column for column in spec.columns if column.max_length is not None
    ]
    length_checks = [
        (
            "too_long",
            column.name,
            f"length({quoted(column.name)}) > {column.max_length}",
        )
        for column in bounded_columns
    ]
    yield _count_violations(df, spec, null_key_checks + length_checks)

    key_counts = df.groupBy(*spec.key).agg(row_count)
    yield _count_violations(
        key_counts, spec, [("repeated_key", ",".join(spec.key), "copies > 1")], "copies"
    )

    for fk in spec.foreign_keys:
        (parent_key,) = registry.tables[fk.parent].key
        parents = tables[fk.parent].selectExpr(
            f"{quoted(parent_key)} AS {quoted(fk.column)}", "true AS present"
        )
        child_counts = (
            df.groupBy(fk.column)
            .agg(row_count)
            .join(parents.distinct(), fk.column, "left")
        )
        is_orphan = f"{quoted(fk.column)} IS NOT NULL AND present IS NULL"
        yield _count_violations(
            child_counts, spec, [("unknown_parent", fk.column, is_orphan)], "copies"
        )


def audit_tables(tables: StoredTables, registry: Registry) -> DataFrame:
    """Return the `checked_rows` and `bad_rows` counts for each table, rule and column set.

    The rules are null_key, too_long, repeated_key and unknown_parent. Child rows are aggregated per parent before
    the join, so a parent with many children does not cause skew.
    """
    return union_all(
        findings
        for spec in registry.tables.values()
        for findings in _audit_table(spec, tables, registry)
    )
