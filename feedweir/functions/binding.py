"""Helpers for evaluating an expression once and reusing the result.

The optimizer inlines an aliased expression into every filter and lambda that references it. That is harmless
for arithmetic but prohibitively expensive for parsing a three-megabyte payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from feedweir.functions.sql import Sql, nested_literal, quoted


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind `name` to `value` within `body`. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns_evaluated_once(df: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add columns that are evaluated exactly once per row, regardless of downstream transformations."""
    fields = ", ".join(f"{value} AS {quoted(name)}" for name, value in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def complex_lit(value: object, data_type: str) -> Column:
    """Build a map, array or struct literal column from plain Python values."""
    return expr(nested_literal(value, data_type))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()
