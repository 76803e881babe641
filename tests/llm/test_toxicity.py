"""The language models are normalised and classify held-out texts correctly. All insults are synthetic."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedweir.llm import queries, toxicity
from feedweir.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from feedweir.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    read_input_rows,
    with_clashing_columns,
    without_clashing_columns,
    random_words,
)
from tests.support import assert_same_rows, collect_rows

EXAMPLES_SCHEMA = "text string, toxic int"
NEUTRAL_WORDS = [*random_words(Random(0), 300), "soggy", "turnip"]


def text(rng: Random, is_toxic: bool, length: int = 80) -> str:
    """Generate random text. Toxic texts contain a fixed word, a stem with a random suffix, or a bigram of neutral words."""
    words = rng.choices(NEUTRAL_WORDS, [1] * 300 + [9, 9], k=length)
    words = re.sub("(soggy )+turnip", "turnip", " ".join(words)).split()
    for _ in range(is_toxic * (2 + length // 50)):
        insult = rng.choice(
            ["Blorp!", "grumpf" + random_words(rng, 1)[0], "soggy turnip"]
        )
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = Random(1)
    return [(text(rng, n % 6 == 0), int(n % 6 == 0)) for n in range(900)]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_label_rows = [("blorp", None), ("blorp", 7)]
    return fit_toxicity(
        with_clashing_columns(
            create_df(spark, examples + invalid_label_rows * 500, EXAMPLES_SCHEMA)
        )
    )


def test_classifies_held_out_texts_of_any_length(spark, model):
    rng = Random(2)
    rows = [
        (n % 2, text(rng, n % 2 == 1, rng.choice([5, 50, 500]))) for n in range(400)
    ]
    rows += [(label, text(rng, label == 1, 200_000)) for label in (0, 1)]
    scored = score_toxicity(create_df(spark, rows), model).collect()
    assert sum((row.toxicity >= 0.7) == row.doc_id for row in scored) >= 0.98 * len(
        rows
    )
    assert [round(row.toxicity) for row in scored[-2:]] == [0, 1]


def test_detects_toxicity_in_script_without_spaces(spark):
    rng = Random(3)
    characters = [chr(0x4E00 + n) for n in range(200)]

    def make_cjk_text(label: int) -> str:
        prefix, suffix = (
            "".join(rng.choices(characters, k=rng.randint(10, 60))) for _ in range(2)
        )
        return prefix + "烂萝卜" * label + suffix

    train_rows, test_rows = (
        [(make_cjk_text(label), label) for label in [1, 0, 0, 0] * 60] for _ in range(2)
    )
    filtered_df = drop_toxic(
        create_df(spark, test_rows, EXAMPLES_SCHEMA),
        fit_toxicity(create_df(spark, train_rows, EXAMPLES_SCHEMA)),
    )
    assert_same_rows(filtered_df, [row for row in test_rows if not row[1]])


def test_probabilities_match_interpolated_kneser_ney(model, examples):
    def unpack_trigrams(grams) -> list[tuple]:
        return [
            tuple(int(gram) >> bits & 2**21 - 1 for bits in (42, 21, 0))
            for gram in grams
        ]

    tokens = range(1, len(model.shared))
    texts_by_label = [
        pa.array([doc for doc, toxic in examples if toxic == label]) for label in (0, 1)
    ]
    trigrams = [
        Counter(unpack_trigrams(toxicity._extract_ngrams(model.vocabulary, texts)[0]))
        for texts in texts_by_label
    ]
    continuation_counts = Counter(
        bigram[-1] for bigram in {gram[1:] for gram in trigrams[0] + trigrams[1]}
    )

    def compute_probability(gram: tuple, counts: Counter) -> float:
        if len(gram) == 1:
            backoff_prob = (continuation_counts[gram[0]] + 1) / (
                continuation_counts.total() + len(tokens)
            )
        else:
            backoff_prob = compute_probability(
                gram[1:], Counter(ngram[1:] for ngram in counts)
            )
        context_counts = [
            count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
        ]
        return (
            (max(counts[gram] - 0.75, 0) + 0.75 * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    for context in (0, 1 << 21 | 1, 1 << 21 | 2, 3 << 21 | 2):
        grams = context << 21 | np.array(tokens)
        actual = model.probabilities(grams)
        assert actual.sum(axis=0) == pytest.approx([1, 1])
        expected = [
            [compute_probability(gram, counts) for counts in trigrams]
            for gram in unpack_trigrams(grams)
        ]
        assert actual == pytest.approx(np.array(expected))


def assert_same_scores(spark, actual_model, expected_model):
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "blorp soggy turnip blorp grumpfa",
        *(text(rng, n % 2 == 1, 20 * n) for n in range(30)),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, [(None, doc) for doc in texts * 2])
    )
    scored = (
        without_clashing_columns(score_toxicity(docs_df, fitted_model))
        for fitted_model in (actual_model, expected_model)
    )
    actual, expected = (sorted(rows, key=lambda row: repr(row[:2])) for rows in scored)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-9
    )


def test_scores_are_unchanged_when_ngrams_do_not_fit_in_memory(spark, model, examples):
    assert_same_scores(
        spark,
        fit_toxicity(create_df(spark, examples, EXAMPLES_SCHEMA), max_grams=12),
        model,
    )


def test_scores_are_unchanged_when_model_cannot_be_broadcast(
    spark, model, examples, as_if_huge
):
    assert_same_scores(
        spark,
        fit_toxicity(create_df(spark, examples, EXAMPLES_SCHEMA), max_vocabulary=2),
        model,
    )


def test_distributed_model_is_complete_normalised_and_accurate(spark, model, examples):
    distributed_model = fit_toxicity(
        create_df(spark, examples, EXAMPLES_SCHEMA), max_vocabulary=9, max_grams=12
    )
    assert_same_scores(spark, distributed_model, model)
    assert distributed_model.vocabulary.count() == len(model.vocabulary) > 9
    assert (
        distributed_model.discounted.count()
        == sum(len(order.grams) for order in model.orders)
        > 12
    )
    grams_df = create_df(
        spark,
        [([0, 1, token],) for token in [1, *model.vocabulary]],
        "gram array<long>",
    )
    with Scratch(spark) as scratch:
        sums = (
            distributed_model.probabilities(grams_df, scratch)
            .groupBy()
            .sum("ordinary", "toxic")
            .first()
        )
    assert list(sums) == pytest.approx([1, 1])
    retained_counts_df = (
        drop_toxic(create_df(spark, examples, EXAMPLES_SCHEMA), distributed_model)
        .groupBy("toxic")
        .count()
    )
    assert (
        dict(collect_rows(retained_counts_df)).get(1, 0) < 15
        and dict(collect_rows(retained_counts_df))[0] > 740
    )


def test_preserves_edge_case_rows_and_assigns_prior_to_empty_texts(spark, model):
    clean_rows = [(None, doc) for doc in EDGE_CASE_TEXTS * 2]
    docs_df = with_clashing_columns(
        create_df(spark, [*clean_rows, (1, "BLORP, blorp"), (1, "BLORP, blorp")])
    )
    assert_same_rows(without_clashing_columns(drop_toxic(docs_df, model)), clean_rows)
    assert [
        row.toxicity for row in score_toxicity(docs_df, model).take(2)
    ] == pytest.approx([151 / 902] * 2)
    assert collect_rows(score_toxicity(create_df(spark, []), model)) == []


@pytest.mark.parametrize("rows", [[], [(None, 0), ("", 0), ("plain words", 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, rows):
    non_toxic_model = fit_toxicity(create_df(spark, rows, EXAMPLES_SCHEMA))
    assert (
        drop_toxic(
            create_df(spark, enumerate([*EDGE_CASE_TEXTS, "blorp " * 500])),
            non_toxic_model,
        ).count()
        == len(EDGE_CASE_TEXTS) + 1
    )


def test_query_meets_precision_and_recall_targets_on_held_out_labels(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_input_rows(sf_dir, "labels")}
    scored = queries.toxicity_scores(spark, sf_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) and confusion[
        1, 1
    ] >= 0.95 * (confusion[1, 1] + confusion[0, 1])
