"""Near-duplicate detection matches a brute-force pairwise comparison, regardless of partitioning."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, lit, octet_length

from feedweir.llm import queries
from feedweir.llm.dedup import buckets, components, documents, links
from feedweir.llm.dedup.documents import drop_near_duplicates, find_near_duplicates
from feedweir.llm.rows import WORD_PATTERN
from feedweir.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    brute_force_components,
    random_text,
    with_clashing_columns,
    without_clashing_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_rows, run_sql


def shingles(text: str | None) -> set:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_rows(texts: list[str | None], threshold_percent: int) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    component_ids = brute_force_components(shingle_sets, threshold_percent)
    return [
        (n, text, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n, text in enumerate(texts)
    ]


def apply_random_edits(rng: Random, base: list[str], num_edits: int) -> list[str]:
    edited = list(base)
    for index, word in zip(
        rng.sample(range(len(base)), num_edits),
        random_words(rng, num_edits),
        strict=True,
    ):
        edited[index] = word
    return edited


def test_matches_brute_force_on_edge_cases_and_near_threshold_pairs(spark):
    rng = Random(1)
    base = random_words(rng, 24)
    long_doc = random_words(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\vTWO ",
        "É two",
        "é two",
        "a b c d",
        "a b c d e",
    ]
    texts += [
        " ".join(words)
        for words in (
            base,
            base[:21],
            base[4:],
            long_doc,
            long_doc[:50_000],
            apply_random_edits(rng, long_doc, 100),
        )
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(create_df(spark, enumerate(texts))), threshold=0.85
    )
    assert_same_rows(without_clashing_columns(result_df), expected_rows(texts, 85))


def test_clusters_spanning_multiple_blocks_stay_connected(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 12)
    monkeypatch.setattr(links, "ANCHORS", 2)
    monkeypatch.setattr(buckets, "KEYS_AT_ONCE", 2_000)
    rng = Random(2)
    base = random_words(rng, 120)
    chain = [random_words(rng, 120)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        " ".join(words)
        for words in [
            *chain,
            *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)),
        ]
    ]
    texts += [texts[70]] * 100 + [random_text(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    expected = expected_rows(texts, 80)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 150
    assert_same_rows(find_near_duplicates(create_df(spark, enumerate(texts))), expected)


def test_large_near_duplicate_cluster_is_shuffled_about_once(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 100)
    tile_sizes, original_compare = [], links._compare

    def spy_compare(tiles_df, similarity_config):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return original_compare(tiles_df, similarity_config)

    monkeypatch.setattr(links, "_compare", spy_compare)
    rng = Random(3)
    base = random_words(rng, 300)
    texts = [" ".join(apply_random_edits(rng, base, 1)) for _ in range(1_500)]
    assert collect_rows(drop_near_duplicates(create_df(spark, enumerate(texts)))) == [
        (0, texts[0])
    ]
    assert max(tile_sizes) < 250 and sum(tile_sizes) < 2 * len(texts)


@pytest.mark.parametrize(
    ("buckets_of", "most_tiles"),
    [(lambda n: [1, 2, 3], 4), (lambda n: [n % 200] if n else list(range(200)), 2)],
    ids=["dense", "sparse"],
)
def test_texts_across_neighbourhoods_are_shuffled_once_per_block(
    spark, monkeypatch, buckets_of, most_tiles
):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 200)
    shuffled_row_counts = []
    original_compare = links._compare

    def spy_compare(tiles_df, similarity_config):
        shuffled_row_counts.append(tiles_df.count())
        return original_compare(tiles_df, similarity_config)

    monkeypatch.setattr(links, "_compare", spy_compare)
    rows = [(n, random_text(Random(n % 400), 8), buckets_of(n), n) for n in range(600)]
    candidates_df = create_df(
        spark, rows, "node long, text string, buckets array<long>, neighbourhood long"
    )
    similarity_config = links.SimilarityConfig(
        documents._encode_words, 5, Fraction(4, 5), documents.BLOCK_BYTES
    )
    with Scratch(spark) as scratch:
        edges_df = links.verify_candidate_pairs(
            candidates_df.withColumn("bytes", octet_length("text")),
            600,
            similarity_config,
            scratch,
        )
        assert set(collect_rows(edges_df)) == {(n + 400, n) for n in range(200)}
    assert shuffled_row_counts[-1] <= most_tiles * len(rows)


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = (random_text(Random(seed), 40) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_a.upper().replace("É", "é")),
        (9, text_a),
    ]
    rows += [
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (1, None),
        (1, None),
        (2, " "),
    ]
    deduplicated = without_clashing_columns(
        drop_near_duplicates(with_clashing_columns(create_df(spark, rows)))
    )
    lowercased = [(doc_id, text and text.lower()) for doc_id, text in deduplicated]
    assert_same_rows(
        lowercased,
        [(5, text_a), (None, text_b), (5, text_c), (1, None), (1, None), (2, " ")],
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicates(
        create_df(spark, []).withColumn("kept", lit("replaced"))
    )
    assert result_df.isEmpty() and dict(result_df.dtypes)["kept"] == "boolean"


def test_lsh_collision_rate_matches_expected_probability():
    rng = Random(4)
    pairs = [
        (base, base[:84]) for base in (random_words(rng, 104) for _ in range(2_000))
    ]
    num_collections = documents.min_collections_for_miss_rate(0.8, 1e-5)
    sides = (pa.array(map(" ".join, side)) for side in zip(*pairs, strict=True))
    left_keys, right_keys = (
        documents._lsh_keys(5, num_collections, texts) for texts in sides
    )
    assert left_keys.shape[1] > 3 * num_collections * documents.HASHES_PER_COLLECTION
    assert (left_keys == right_keys).any(axis=1).all()
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**6, abs=0.01)


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 1)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1_999, n) for n in range(1_000, 1_500)]
        + [(2_000, 2_000)]
    )
    edges += np.random.default_rng(5).integers(3_000, 3_600, (300, 2)).tolist()
    expected = {}
    for edge in edges:
        component = frozenset(edge).union(*(expected.get(node, ()) for node in edge))
        expected |= dict.fromkeys(component, component)
    with Scratch(spark) as scratch:
        result_df = components.connected_components(
            create_df(spark, edges, "a long, b long").repartition(8), scratch
        )
        grouped = result_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in grouped) == sorted(
        map(sorted, set(expected.values()))
    )


def test_query_matches_reference_sql(spark, data_dir):
    columns, rows = run_sql(data_dir, queries.load_sql("near_duplicate_components"))
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)
