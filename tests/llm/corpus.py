"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\n",
    "\0",
    "é",
    "😀 \u00a0\u2028 İß",
    "a" * 3_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row place first key document lines removed luck lot tilt weight salt count digest bucket node component "
    "group_rows group_hash content original payload offset part rendered shard block variant rank is_toxic a.b"
).split()

PYTHON_NODES = ("Python", "Pandas", "Arrow")


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def without_clashing_columns(df: DataFrame) -> list[tuple]:
    """Assert that the clashing columns are unchanged and return the collected rows without them."""
    rows = [row.asDict() for row in df.collect()]
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return [
        tuple(value for name, value in row.items() if name not in CLASHING_COLUMNS)
        for row in rows
    ]


def shuffle_files(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file that a local session has on disk."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def shuffle_bytes_since(spark: SparkSession, files_before: dict[Path, int]) -> int:
    return sum(
        size for path, size in shuffle_files(spark).items() if path not in files_before
    )


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def random_words(rng: Random, word_count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 8)))
        for _ in range(word_count)
    ]


def random_text(rng: Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def brute_force_components(sets: list[set], threshold_pct: int) -> list[int]:
    """Label each set with the lowest index in its connected component, comparing all pairs.

    Two non-empty sets are connected if their Jaccard similarity is at least `threshold_pct` percent.
    """
    labels = list(range(len(sets)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if not left or labels[j] == labels[i]:
                continue
            if 100 * min(len(left), len(right)) < threshold_pct * max(
                len(left), len(right)
            ):
                continue
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                min_label, max_label = sorted((labels[j], labels[i]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
