"""MaxScore matches brute-force scoring while traversing fewer postings."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from feedweir.llm import queries, search
from feedweir.llm.search import InvertedIndex, quantise, top_k
from tests.llm.corpus import create_df, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, collect_rows, run_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def best(query: list[int], rows: list[tuple], k: int) -> list[tuple[int, int]]:
    scores = [
        (vec_id, sum(x * y for x, y in zip(query, vector, strict=False)))
        for vec_id, vector in rows
    ]
    clipped = [
        (vec_id, max(-(2**63), min(score, 2**63 - 1))) for vec_id, score in scores
    ]
    return sorted(clipped, key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize(
    ("low", "high", "density"), [(-99, 99, 1), (-1, 2, 0.5), (0, 9, 0.05), (-9, 0, 1)]
)
def test_index_is_exact_for_ties_and_negative_and_sparse_vectors(low, high, density):
    rng = np.random.default_rng(1)
    vectors = rng.integers(low, high, (300, 12)) * (rng.random((300, 12)) < density)
    ids = rng.permutation(300)
    index = InvertedIndex(ids, vectors)
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    for query in [*vectors[:40], *-vectors[:40], np.zeros(12, int)]:
        for k in (1, 5, 400):
            assert index.best(query, k, skipped_id=7) == best(
                query.tolist(), [row for row in rows if row[0] != 7], k
            )


def test_skips_long_posting_lists_of_low_scoring_terms():
    rng = np.random.default_rng(2)
    common = rng.integers(1, 3, (5_000, 6))
    rare = rng.integers(40, 90, (5_000, 4)) * (rng.random((5_000, 4)) < 0.01)
    index = InvertedIndex(np.arange(5_000), np.hstack([common, rare]))
    index.best(np.ones(10, int), 5)
    assert 0 < index.postings_traversed <= np.count_nonzero(rare)


def test_top_k_is_exact_across_shards_and_blocks_with_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_CELLS", 60)
    monkeypatch.setattr(search, "BLOCK_CELLS", 200)
    rng = Random(3)
    valid_rows = [
        (n, [rng.randint(-3, 3) for _ in range(rng.randint(0, 4))]) for n in range(100)
    ]
    valid_rows += [
        valid_rows[5],
        (6, [9, 9]),
        (200, [2**62, -(2**63)]),
        (201, [2**62, 1]),
    ]
    vectors_df = with_clashing_columns(
        create_df(
            spark,
            [*valid_rows, (None, [9]), (300, None), (301, [9, None])],
            VECTORS_SCHEMA,
        )
    )
    result_df = top_k(
        vectors_df.withColumnRenamed("vec_id", "query_id"),
        vectors_df,
        3,
        skip_own_id=True,
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    expected = [
        (query_id, rank, *hit)
        for query_id, query in {
            (vec_id, tuple(vector)) for vec_id, vector in valid_rows
        }
        for rank, hit in enumerate(
            best(query, [row for row in valid_rows if row[0] != query_id], 3), 1
        )
    ]
    assert_same_rows(result_df, expected)


def test_top_k_handles_single_row_and_empty_inputs(spark):
    single_df = create_df(spark, [(1, [2])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert collect_rows(top_k(single_df.toDF("query_id", "vector"), single_df, 5)) == [
        (1, 1, 1, 4)
    ]
    assert collect_rows(top_k(single_df.toDF("query_id", "vector"), empty_df, 5)) == []
    assert collect_rows(top_k(empty_df.toDF("query_id", "vector"), single_df, 5)) == []


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = create_df(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        vector
        for (vector,) in embeddings_df.select(quantise("embedding", 256)).collect()
    ] == [[128, -1], [], *[None] * 4]


def test_query_matches_reference_sql(spark, data_dir):
    columns, rows = run_sql(data_dir, queries.load_sql("nearest_vectors"))
    result_df = queries.nearest_vectors(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)
