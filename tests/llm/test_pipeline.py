"""Each pipeline stage consumes the previous stage's output. All texts, including the insults, are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from random import Random

import corpus_pipeline
from feedweir.llm.bpe import Vocabulary
from feedweir.llm.queries import VOCABULARY_FILE
from feedweir.sources.scratch import Scratch, get_scratch_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df,
    random_text,
    shuffle_bytes_since,
    shuffle_files,
    with_clashing_columns,
    random_words,
)
from tests.llm.test_bpe import encode_with_tiktoken
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    rng = Random(1)
    footer = "All rights reserved by the makers of this page, number"
    long_doc = random_words(rng, 300)
    texts = {n: random_text(rng, 40) for n in range(120)}
    texts |= {n: f"blorp {random_text(rng, 30)} blorp" for n in range(120, 150)}
    texts |= {
        200: f"{texts[0]}\n{footer} 1",
        201: f"own words\n{footer} 2",
        202: texts[1],
        203: None,
        204: "",
    }
    texts |= {
        205: " ".join(long_doc),
        206: "\n".join(" ".join(long_doc[n : n + 10]) for n in range(0, 300, 10)),
    }
    rows = [
        (n, text, None, "big" if n % 4 else "small", len(text) if text else None)
        for n, text in texts.items()
    ]
    docs_df = with_clashing_columns(
        create_df(
            spark, [*rows, rows[2], (None, "no id", None, None, None)], DOCUMENTS_SCHEMA
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(
        spark, [(n, int(n >= 120)) for n in range(150)], LABELS_SCHEMA
    ).write.parquet(str(tmp_path / "labels.parquet"))

    stage_outputs, input_dtypes = {}, docs_df.dtypes
    with Scratch(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = scratch.keep(stage(spark, docs_df, str(tmp_path)))
            stage_outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }

    assert id_counts["toxicity"] == Counter([*range(120), *range(200, 207), 2, None])
    assert id_counts["toxicity"] - id_counts["line_dedup"] == {202: 1}
    cleaned = {
        row.doc_id: (row.text, row.n_chars) for row in stage_outputs["line_dedup"]
    }
    assert [cleaned[n] for n in (200, 201, 203)] == [
        (f"{footer} 1", len(footer) + 2),
        ("own words", 9),
        (None, None),
    ]
    assert id_counts["line_dedup"] - id_counts["near_dedup"] == {206: 1, 2: 1}

    word_counts = Counter()
    for row in stage_outputs["mixing"]:
        word_counts[row.source] += len((row.text or "").split())
    assert (
        1.8 < word_counts["small"] / word_counts["big"] < 2.2
        and word_counts[None] == 6
        and max(id_counts["mixing"].values()) == 3
    )
    assert id_counts["bpe"] == id_counts["mixing"]
    expected = encode_with_tiktoken(
        Vocabulary.from_file(VOCABULARY_FILE),
        [cleaned[row.doc_id][0] for row in stage_outputs["bpe"]],
    )
    assert [row.token_ids for row in stage_outputs["bpe"]] == expected


def test_shuffle_files_are_cleaned_up_between_stages(spark, tmp_path, monkeypatch):
    rows = [(n, "blorp " * (n % 2) + random_text(Random(n), 100)) for n in range(200)]
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [(n, n % 2) for n, _ in rows], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    initial_files = shuffle_files(spark)
    leftover_bytes = []

    def record_shuffle_bytes(spark, docs_df, sf_dir):
        assert docs_df.count() > 0
        leftover_bytes.append(shuffle_bytes_since(spark, initial_files))
        return docs_df.repartition(4)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            corpus_pipeline.STAGES[0],
            ("look", record_shuffle_bytes),
            ("again", record_shuffle_bytes),
        ],
    )
    corpus_pipeline.run(spark, str(tmp_path))
    assert max(leftover_bytes) < sum(len(text) for _, text in rows) / 10


def test_empty_input_returns_no_rows_and_leaves_only_result_in_scratch_dir(
    spark, tmp_path
):
    def list_scratch_dirs() -> set[str]:
        return {
            name for name in os.listdir(get_scratch_dir(spark)) if "scratch" in name
        }

    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    initial_dirs = list_scratch_dirs()
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
    assert len(list_scratch_dirs() - initial_dirs) == 1
