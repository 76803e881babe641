"""Read and write Parquet directories bucketed by key, to avoid a shuffle when joining on that key.

Spark only supports bucketing through its catalog, so the directory is registered as an external table for
the duration of a write or while a read is planned. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedweir.functions.sql import quoted, text_literal


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"feedweir_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, url: str, count: int, key: Sequence[str]) -> None:
    """Write one file per bucket to a new directory. Input that already has this bucketing is not shuffled."""
    with _temp_table_name(df.sparkSession) as table_name:
        df.repartition(count, *key).write.bucketBy(count, *key).sortBy(
            *key
        ).saveAsTable(table_name, "parquet", path=url)


def read_bucketed(
    spark: SparkSession, url: str, schema: StructType, count: int, key: Sequence[str]
) -> DataFrame:
    """Read a directory written by `write_bucketed`. `count` and `key` must match those used for the write."""
    clauses = f"CLUSTERED BY ({', '.join(map(quoted, key))}) INTO {count} BUCKETS LOCATION {text_literal(url)}"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {clauses}"
        )
        return spark.table(table_name)
