"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize.

Every stage takes the Spark session, the output of the previous stage, and the directory of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from feedweir.llm import bpe, mixing, toxicity
from feedweir.llm.dedup.documents import drop_near_duplicates
from feedweir.llm.dedup.lines import dedup_lines
from feedweir.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    VOCABULARY_FILE,
    read_table,
    train_toxicity_model,
)
from feedweir.llm.rows import WORD_PATTERN, pack_row, unpack_row
from feedweir.sources.scratch import Scratch, releasing_shuffles


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Documents without words are kept."""
    with releasing_shuffles(spark):
        return toxicity.drop_toxic(
            docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
        )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute `n_chars`. Documents that lose all their words are dropped."""
    deduped_df = dedup_lines(pack_row(docs, doc_id=col("doc_id"), text=col("text")))
    changed = size("removed_lines") > 0
    n_chars = when(changed, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(
        deduped_df.filter(~changed | col("text").rlike(WORD_PATTERN)),
        text=col("text"),
        n_chars=n_chars,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity on five-word shingles. Documents without words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that each source's share of words follows its weight."""
    return mixing.mix_corpus(docs, mixing.cycled_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`. Null text produces no tokens."""
    return bpe.tokenize(docs, bpe.Vocabulary.from_file(VOCABULARY_FILE)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to the shared checkpoint directory, read back, and deleted once the next is written.
    Shuffle files are released between stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        with releasing_shuffles(spark):
            docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
