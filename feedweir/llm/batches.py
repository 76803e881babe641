"""Process Arrow batches in chunks so that task memory usage does not depend on partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from feedweir.llm.rows import clean_text

CHUNK_BYTES = 2**20
_ROWS_PER_SLICE = 64

# The JVM and the Python worker each hold a batch off-heap. Spark's 64 MB default suits narrow rows, not long text.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session, unless one is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a batch size suited to rows containing long text."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices of consecutive chunks of about `target_size`. Items are never split."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `target_bytes` bytes."""
    return (
        texts[start:end]
        for start, end in chunk_ranges(
            pc.binary_length(texts).to_numpy() + 1, target_bytes
        )
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and each text's start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def map_texts(
    text_col: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF. The chunks never contain nulls.

    Spark evaluates all such columns of a projection in the same Python worker.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, iter_chunks(texts))))

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(clean_text(text_col))


def batch_by_weight[T](
    items: Iterable[T], weight_func: Callable[[T], int], target_weight: int
) -> Iterator[list[T]]:
    """Group items into batches, yielding each as soon as its total weight reaches `target_weight`."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_func(item)
        if total_weight >= target_weight:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[list[dict]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to an iterator over each partition's groups. The caller must ensure group sizes are bounded.

    Unlike `applyInArrow`, this avoids the overhead of an Arrow batch per group, which matters when most have two rows.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            list(group) for _, group in groupby(iter_rows(batches), itemgetter(*keys))
        )

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )
