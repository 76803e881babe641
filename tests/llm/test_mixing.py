"""Tests for corpus mixing: target sizes, exponentially tilted sampling rates and rounding to copy counts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from feedweir.llm import queries
from feedweir.llm.mixing import cycled_weights, mix_corpus, named_weights, plan_mix
from feedweir.llm.rows import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_NODES,
    create_df,
    read_input_rows,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

TOKEN_COUNTS_SCHEMA = "doc_id long, source string, tokens long"


def compute_target_sizes(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: budget * weights[source] / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def group_by_source(rows) -> dict:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def round_robin_weights(sources) -> dict:
    return {
        source: 1 + n % 3
        for n, source in enumerate(
            sorted(sources, key=lambda name: (name is None, name))
        )
    }


def test_tilted_rates_meet_targets_and_copy_counts_match_rates(spark):
    rng = Random(1)
    sources = Counter(
        {"hot": 3_000, "b": 500, "Z": 150, "é": 400, "😀": 9, "\uffee": 700, None: 200}
    ).elements()
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.3))) for n, source in enumerate(sources)
    ] + [(-1, "void", None)]
    plan_df = plan_mix(
        create_df(spark, rows, TOKEN_COUNTS_SCHEMA),
        cycled_weights([1, 2, 3]),
        size=col("tokens"),
    )
    assert not any(node in get_physical_plan(plan_df) for node in PYTHON_NODES)

    rows_by_source = group_by_source(plan_df.collect())
    targets = compute_target_sizes(
        {
            source: sum(row.size for row in group)
            for source, group in rows_by_source.items()
        },
        round_robin_weights(rows_by_source),
    )
    for source, group in rows_by_source.items():
        assert group[0].target == pytest.approx(targets[source])
        assert sum(row.size * row.rate for row in group) == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= min(math.floor(row.rate) + 1, 3)
            for row in group
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in group
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    low_rate_rows = [row for row in rows_by_source["hot"] if row.rate < 0.5]
    assert sum(row.copies for row in low_rate_rows) == pytest.approx(
        sum(row.rate for row in low_rate_rows), rel=0.15
    )

    reordered_plan_df = plan_mix(
        create_df(spark, rows[::-1], TOKEN_COUNTS_SCHEMA).repartition(5),
        cycled_weights([1, 2, 3]),
        size=col("tokens"),
    )
    assert_same_rows(
        reordered_plan_df.select("doc_id", "copies"), plan_df.select("doc_id", "copies")
    )


def test_mix_replicates_full_rows_for_edge_case_documents(spark):
    rows = [
        (n, text, "wanted")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "word " * 200_000])
    ]
    rows += [(None, "no id", "wanted")] * 2 + [
        (50, "word " * 900_000, "unwanted"),
        (51, "", None),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, rows, "doc_id long, text string, source string")
    )
    copy_counts = Counter(
        without_clashing_columns(mix_corpus(docs_df, named_weights({"wanted": 1})))
    )
    assert copy_counts == Counter(
        row
        for row in rows[:-2]
        for _ in range(3 if re.search(WORD_PATTERN, row[1] or "") else 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            mix_corpus(
                create_df(spark, [], TOKEN_COUNTS_SCHEMA),
                cycled_weights([1]),
                size=col("tokens"),
            )
        )
        == []
    )


def test_source_mix_query_samples_each_source_close_to_target(spark, data_dir):
    actual = queries.source_mix(spark, data_dir).collect()
    expected_sizes = [
        (row["doc_id"], len(re.findall(WORD_PATTERN, row["text"] or "")))
        for row in read_input_rows(data_dir, "documents")
    ]
    assert_same_rows([(row.doc_id, row.size) for row in actual], expected_sizes)
    rows_by_source = group_by_source(actual)
    targets = compute_target_sizes(
        {
            source: sum(row.size for row in group)
            for source, group in rows_by_source.items()
        },
        round_robin_weights(rows_by_source),
    )
    for source, group in rows_by_source.items():
        assert (group[0].source_size, group[0].target) == pytest.approx(
            (sum(row.size for row in group), targets[source])
        )
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert all(row.taken <= 3 * row.size for row in group)
