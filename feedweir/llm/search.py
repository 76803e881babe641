"""Exact top-k inner product search using MaxScore (Turtle and Flood, 1995).

Each dimension is treated as a term whose posting list holds the vectors with a non-zero value in that dimension. For
a given query, each term has an upper bound on its score contribution. Once k scores are known, the lowest-bound terms
whose bounds sum to less than the k-th score are non-essential: no vector can enter the top k on those terms alone.
Only the essential posting lists are traversed, and the remaining terms are probed only for candidates that can still
reach the top k. Each shard of vectors is searched independently, and the per-shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from feedweir.llm.batches import positions_in_segments

# Approximate number of vector components per vector shard and per query block. A task holds one of each.
SHARD_CELLS = 2**19
BLOCK_CELLS = 2**19

_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "variant", "vec_id", "score"], pa.int64())
)


def quantise(vector: Column | str, scale: float) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * float(scale)))
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own_id: bool = False
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for the k highest inner products per query.

    `queries` must have `query_id` and `vector`, and `vectors` must have `vec_id` and `vector`, where `vector` is an
    array of signed integers. Ties are broken by ascending `vec_id`. `skip_own_id` excludes rows whose `vec_id`
    equals the `query_id`.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate vectors are
    ranked separately, while queries are deduplicated on id and vector. Scores are clamped to the range of a long.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _assign_partitions(
        _filter_valid_vectors(queries, "query_id").distinct(),
        "block",
        BLOCK_CELLS,
        lit(0),
    )
    # Salt with the input partition id, which spreads out duplicate rows and is stable across task retries.
    vectors, num_shards = _assign_partitions(
        _filter_valid_vectors(vectors, "vec_id"),
        "shard",
        SHARD_CELLS,
        spark_partition_id(),
    )
    queries = queries.withColumn("variant", xxhash64("vector")).withColumn(
        "shard", _explode_partition_ids(num_shards)
    )
    vectors = vectors.withColumn("block", _explode_partition_ids(num_blocks))
    cogrouped = vectors.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search(shard, query_block, k, skip_own_id)

    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, variant long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, key: str) -> DataFrame:
    typed = df.select(
        col(key).cast("long").alias(key),
        col("vector").cast("array<long>").alias("vector"),
    )
    return typed.filter(isnotnull(key) & forall("vector", isnotnull))


def _assign_partitions(
    df: DataFrame, name: str, cells: int, salt: Column
) -> tuple[DataFrame, int]:
    """Add hash partition id column `name`, targeting `cells` components each. Also return the partition count."""
    row_count, num_dims = df.agg(count("*"), F.max(size("vector"))).first()
    num_partitions = max(math.ceil(row_count * (num_dims or 1) / cells), 1)
    return (
        df.withColumn(
            name, pmod(xxhash64(*df.columns, salt), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    matrix[
        np.repeat(np.arange(len(lengths)), lengths), positions_in_segments(lengths)
    ] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search(
    shard: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = []
    if shard.num_rows and query_block.num_rows:
        num_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 1
            for table in (shard, query_block)
        )
        vectors = _to_matrix(shard["vector"], num_dims)
        queries = _to_matrix(query_block["vector"], num_dims)
        if (
            num_dims
            * np.abs(vectors, dtype=float).max()
            * np.abs(queries, dtype=float).max()
            > _LONG.max / 4
        ):
            vectors = vectors.astype(object)
            queries = queries.astype(object)
        index = InvertedIndex(shard["vec_id"].to_numpy(), vectors)
        for query_key, query in zip(
            query_block.select(["query_id", "variant"]).to_pylist(),
            queries,
            strict=True,
        ):
            hits = index.best(query, k, query_key["query_id"] if skip_own_id else None)
            results += [
                query_key | {"vec_id": vec_id, "score": score} for vec_id, score in hits
            ]
    return pa.Table.from_pylist(results, _RESULT_SCHEMA)


class InvertedIndex:
    """Posting lists for one shard, plus a dense column per term for random access."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._columns = np.ascontiguousarray(vectors.T)
        self._lowest = vectors.min(axis=0, initial=0)
        self._highest = vectors.max(axis=0, initial=0)
        self._by_value = np.argsort(self._columns)
        # Dense terms need no explicit posting list: their whole column is scanned instead.
        posting_rows = (
            rows if 2 * len(rows) < len(ids) else slice(None)
            for rows in map(np.flatnonzero, self._columns)
        )
        self._postings = [
            (rows, column[rows])
            for rows, column in zip(posting_rows, self._columns, strict=True)
        ]
        self.postings_traversed = 0

    def best(
        self, query: np.ndarray, k: int, skipped_id: int | None = None
    ) -> list[tuple[int, int]]:
        """Return (id, score) for the k highest-scoring vectors."""
        upper_bounds = np.maximum(query * self._lowest, query * self._highest)
        terms = [term for term in np.argsort(upper_bounds).tolist() if query[term]]
        # Entry n is the maximum score contribution of the first n terms.
        cumulative_bounds = np.append(0, np.cumsum(upper_bounds[terms])).tolist()
        rows = np.flatnonzero(self._ids != skipped_id)
        partial_scores = np.zeros(len(self._ids), query.dtype)

        # Seed the threshold from the vectors with the largest single-term contributions.
        seed_rows = np.union1d(
            self._by_value[query > 0, -k:], self._by_value[query < 0, :k]
        )
        threshold = self._kth_score(
            query, k, seed_rows[self._ids[seed_rows] != skipped_id]
        )
        while terms and cumulative_bounds[len(terms)] >= threshold:
            term = terms.pop()
            posting_rows, values = self._postings[term]
            partial_scores[posting_rows] += query[term] * values
            self.postings_traversed += len(values)

        scores = partial_scores[rows]
        if len(rows) > k:
            threshold = max(
                threshold,
                self._kth_score(query, k, rows[np.argpartition(scores, -k)[-k:]]),
            )
        while True:
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[len(terms)]
            )
            rows = rows[competitive]
            scores = scores[competitive]
            if not terms:
                break
            term = terms.pop()
            scores += query[term] * self._columns[term][rows]

        scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        top_indices = np.lexsort((self._ids[rows], ~scores))[:k]
        return list(
            zip(
                self._ids[rows[top_indices]].tolist(),
                scores[top_indices].tolist(),
                strict=True,
            )
        )

    def _kth_score(self, query: np.ndarray, k: int, rows: np.ndarray) -> float:
        """Return the k-th highest score among `rows`, which is a lower bound on every top-k score."""
        if len(rows) < k:
            return -math.inf
        score = min(np.partition(self._vectors[rows] @ query, -k)[-k], _LONG.max)
        return score if score > _LONG.min else -math.inf
