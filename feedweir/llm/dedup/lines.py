"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sort_array,
    split,
    struct,
    when,
)

from feedweir.functions.binding import let
from feedweir.functions.sql import quoted
from feedweir.functions.text import is_blank
from feedweir.llm.batches import get_bytes_and_offsets
from feedweir.llm.dedup.classes import assign_cluster_representatives
from feedweir.llm.dedup.links import SimilarityConfig
from feedweir.llm.dedup.minhash import band_keys, one_permutation_signatures
from feedweir.llm.dedup.shingles import shingle_columns
from feedweir.llm.hashing import GOLDEN_RATIO_32
from feedweir.llm.rows import identity, pack_row, unpack_row
from feedweir.operators.joins import lookup
from feedweir.sources.scratch import Scratch, pin, releasing_shuffles

ROWS_PER_BAND = 6
BLOCK_BYTES = 2**19


def min_bands_for_recall(threshold: float, recall: float) -> int:
    """Return the fewest bands for two lines at `threshold` to match in some band with probability >= `recall`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    return next(
        bands
        for bands in count(1)
        if (1 - threshold**ROWS_PER_BAND) ** bands <= 1 - recall
    )


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one line per near-duplicate cluster in `text`, and add `n_lines` (original count) and `removed_lines`.

    Text is split on line feeds, and `removed_lines` holds zero-based line numbers. Shingles are n-grams of `width`
    characters; a shorter line is one shingle. Lines match if the Jaccard similarity of their shingle sets is at
    least `threshold`. A pair exactly at the threshold is found with probability about `recall`; identical lines
    are always found. Each cluster of connected matches keeps its first line in the document with the minimum id.

    Blank lines and null or empty texts are preserved. Null ids sort last. Rows with the same id and text are
    treated as one document and get the same result.
    """
    bands = min_bands_for_recall(threshold, recall)
    similarity = SimilarityConfig(
        _to_code_points, width, Fraction(str(threshold)), BLOCK_BYTES
    )
    lines_df = docs.select(
        identity(doc_id, text).alias("document"), split(text, "\n").alias("lines")
    )
    lines_df = lines_df.select(
        "document", posexplode_outer("lines").alias("number", "line")
    )
    items_df = lines_df.filter(f"NOT {is_blank('line')}").select(
        struct("document", "number").alias("place"), col("line").alias("text")
    )
    line_count = docs.agg(F.sum(_line_count(col(text)))).first()[0] or 0
    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        clusters_df = assign_cluster_representatives(
            items_df,
            partial(_lsh_keys, width, bands),
            bands * line_count,
            similarity,
            scratch,
        )
        duplicates_df = clusters_df.filter("place != first").select("place.*")
        removals_df = pin(
            duplicates_df.groupBy("document").agg(
                sort_array(collect_set("number")).alias("removed")
            )
        )

    joined_df = lookup(
        pack_row(docs, document=identity(doc_id, text)), removals_df, ["document"]
    )
    original_text = col("row")[text]
    # Take the slice before each removed line and after the last one. This is linear however many lines are removed.
    slices = """zip_with(concat(array(-1), removed), concat(removed, array(size(lines))),
                            (before, after) -> slice(lines, before + 2, after - before - 1))"""
    deduped_text = expr(
        let(
            "lines",
            rf"split(row.{quoted(text)}, '\n')",
            rf"array_join(flatten({slices}), '\n')",
        )
    )
    return unpack_row(
        joined_df,
        **{text: when(isnull("removed"), original_text).otherwise(deduped_text)},
        n_lines=_line_count(original_text),
        removed_lines=coalesce("removed", array()),
    )


def _line_count(text: Column) -> Column:
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return when(text != "", newline_count + 1).otherwise(0).cast("long")


def _to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        str(get_bytes_and_offsets(lines)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points + 1, pc.utf8_length(lines).to_numpy()


def _lsh_keys(width: int, bands: int, lines: pa.Array) -> np.ndarray:
    columns, starts, counts = shingle_columns(*_to_code_points(lines), width)
    hashes = np.zeros_like(columns[0])
    for column in columns:
        hashes += column
        hashes *= GOLDEN_RATIO_32
        hashes ^= hashes >> 15
    return band_keys(
        one_permutation_signatures(hashes[starts], counts, bands * ROWS_PER_BAND),
        ROWS_PER_BAND,
    )
