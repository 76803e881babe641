"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedweir.functions.sql import Sql


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def evaluate(
    spark: SparkSession, texts: Iterable[str | None], build_expr: Callable[[Sql], Sql]
) -> list:
    """Evaluate a SQL expression on each string and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [value for (value,) in df.selectExpr(build_expr("text")).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        _to_multiset(collect_rows(x) if isinstance(x, DataFrame) else x)
        for x in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()
