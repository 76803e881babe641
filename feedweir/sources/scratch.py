"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedweir.functions.sql import Sql
from feedweir.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="feedweir-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/feedweir-{purpose}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` and truncate the lineage with a reliable checkpoint."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    For steps that write or checkpoint their results, peak disk usage is then that of the largest step, not the sum.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class Scratch:
    """Temporary Parquet tables for a job's intermediate results.

    Unlike checkpoints, they support column and partition pruning in downstream steps.
    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_scratch_dir(spark), "feedweir-scratch-")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
        return self._spark.read.schema(rows.schema).parquet(path)

    def measure(self, rows: DataFrame, /, **aggregates: Sql) -> tuple[DataFrame, dict]:
        """Materialize `rows` and return the resulting DataFrame with a dict of the computed `aggregates`."""
        staged_df = self.keep(rows)
        return (
            staged_df,
            staged_df.selectExpr(
                *(f"{expr} AS {name}" for name, expr in aggregates.items())
            )
            .first()
            .asDict(),
        )
