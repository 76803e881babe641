"""Tests that fuzzy line deduplication matches a brute-force comparison of all line pairs."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from feedweir.llm import queries
from feedweir.llm.dedup import classes, lines, links
from feedweir.llm.dedup.lines import dedup_lines
from feedweir.sources.scratch import SHUFFLE_CLEANUP_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    read_input_rows,
    brute_force_components,
    random_text,
    shuffle_bytes_since,
    shuffle_files,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def expected_rows(docs: list[tuple[int, str | None]]) -> list[tuple]:
    lines_by_doc = {
        doc_id: text.split("\n") if text else [] for doc_id, text in sorted(docs)
    }
    first_seen = {}
    for doc_id, doc_lines in lines_by_doc.items():
        for line_number, line in enumerate(doc_lines):
            if line.strip(" \t\v\f\r"):
                first_seen.setdefault(line, (doc_id, line_number))
    labels = brute_force_components(
        [
            {line[n : n + 5] for n in range(max(len(line) - 4, 1))}
            for line in first_seen
        ],
        80,
    )
    retained_positions = {
        position for i, position in enumerate(first_seen.values()) if labels[i] == i
    }
    rows = []
    for doc_id, text in docs:
        removed_indices = [
            n
            for n, line in enumerate(lines_by_doc[doc_id])
            if line in first_seen and (doc_id, n) not in retained_positions
        ]
        retained_lines = [
            lines_by_doc[doc_id][n]
            for n in sorted(
                set(range(len(lines_by_doc[doc_id]))) - set(removed_indices)
            )
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines_by_doc[doc_id]),
                removed_indices,
            )
        )
    return rows


def test_removes_near_duplicate_lines_and_keeps_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_TEXTS", 25)
    rng = Random(1)
    base_lines = [random_text(rng, 12) for _ in range(4)]
    long_line = random_text(rng, 30_000)

    def generate_line() -> str:
        chars = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 2)):
            chars[rng.randrange(len(chars))] = rng.choice("xy😀")
        return rng.choice(
            [
                "".join(chars),
                "".join(chars),
                random_text(rng, 8),
                "",
                " \r",
                "ok",
                "okay",
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_line,
        f"{long_line} and more\n\nend",
        "again\n" * 20_000,
    ]
    texts += [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(120)
    ]
    docs = list(enumerate(texts))
    deduped_df = dedup_lines(
        with_clashing_columns(create_df(spark, docs)), recall=1 - 1e-6
    )
    assert sorted(without_clashing_columns(deduped_df)) == expected_rows(docs)


def test_unique_lines_are_not_shuffled_and_shuffle_files_are_cleaned_up(
    spark, monkeypatch, as_if_huge
):
    join_row_counts = []
    original_lookup = classes.lookup

    def spy_lookup(rows, table, keys, *args, **kwargs):
        if keys == ["digest"]:
            join_row_counts.append(rows.count())
        return original_lookup(rows, table, keys, *args, **kwargs)

    monkeypatch.setattr(classes, "lookup", spy_lookup)
    rng = Random(3)
    duplicate_lines = [random_text(rng, 20) for _ in range(100)]
    docs = [
        (
            n,
            "\n".join(
                [duplicate_lines[n % 100], *(random_text(rng, 20) for _ in range(9))]
            ),
        )
        for n in range(200)
    ]
    files_before = shuffle_files(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    deduped_df = dedup_lines(create_df(spark, docs))
    assert (
        shuffle_bytes_since(spark, files_before)
        < sum(len(text) for _, text in docs) / 10
    )
    assert (
        200 <= join_row_counts[0] < 500
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )
    assert dict(deduped_df.select("doc_id", "removed_lines").collect()) == {
        n: [0] * (n >= 100) for n in range(200)
    }


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "shared line\nof no one"),
        (7, "shared line\nshared line"),
        (7, "shared line\nshared line"),
    ]
    deduped_df = dedup_lines(create_df(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        deduped_df, [(None, "of no one"), (7, "shared line"), (7, "shared line")]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_lines(create_df(spark, []))) == []


def test_lsh_bands_reach_target_recall_at_similarity_threshold():
    rng = Random(2)
    full_lines = [random_text(rng, 40)[:104] for _ in range(4_000)]
    num_bands = lines.min_bands_for_recall(0.8, 0.999)
    band_matches = lines._lsh_keys(
        5, num_bands, pa.array(full_lines)
    ) == lines._lsh_keys(5, num_bands, pa.array(line[:84] for line in full_lines))
    assert band_matches.any(axis=1).mean() > 0.997
    assert band_matches.mean() == pytest.approx(0.8**lines.ROWS_PER_BAND, abs=0.01)


def test_deduplicated_lines_query_matches_brute_force(spark, data_dir):
    reference_rows = expected_rows(
        [(row["doc_id"], row["text"]) for row in read_input_rows(data_dir, "documents")]
    )
    expected = [
        (doc_id, n_lines, len(removed_indices), text)
        for doc_id, text, n_lines, removed_indices in reference_rows
    ]
    assert_same_rows(queries.deduplicated_lines(spark, data_dir), expected)
