"""Audit queries that run the operators on a directory of `documents`, `labels`, `pages` and `embeddings` tables.

Large operator outputs are returned as digests. Where a result can be expressed in SQL, `sql/<query>.sql` provides
a DuckDB reference query that the tests compare against.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from feedweir.functions.sql import is_one_of
from feedweir.llm import bpe, mixing, search, toxicity
from feedweir.llm.dedup.documents import find_near_duplicates
from feedweir.llm.dedup.lines import dedup_lines
from feedweir.llm.secrets.scan import BASE_RULES, find_secrets
from feedweir.llm.warc.reader import read_index, read_records
from feedweir.llm.warc.writer import write_archives
from feedweir.operators.joins import lookup
from feedweir.queries import NOW
from feedweir.sources.scratch import pin, new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_sql(name: str) -> str:
    return (
        resources.files("feedweir.llm")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cycled_weights(SOURCE_WEIGHTS)
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets in each document: counts and a digest for the base rules, and spans for all rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    format_spans_sql = "array_join(transform({}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')".format
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(secrets, it -> it.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(f'filter(secrets, it -> {is_one_of("it.kind", kinds)})')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages in the shared scratch directory and return the records read back from it."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives"), NOW
    )
    records = read_records(read_index(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed, and the number of lines removed."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "CAST(size(removed_lines) AS long) AS n_removed", "text"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    round_trip = bpe.round_trip(
        "text", bpe.Vocabulary.from_file(VOCABULARY_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return docs.selectExpr(
        "doc_id",
        "CAST(size(coded.ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 over five-word shingles."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        threshold=0.85,
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th embedding, quantised to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise("embedding", 256).alias("vector")
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return search.top_k(queries, vectors, k=5, skip_own_id=True)


def is_held_out() -> Column:
    """Return a predicate that selects the third of the documents held out for model evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on all labelled documents outside the holdout set. A document is toxic if any of its labels is toxic."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    labels = pin(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity(lookup(docs, labels, ["doc_id"], "inner"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted.alias("predicted"),
    )
