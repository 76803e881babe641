"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate r, its expected number of copies. Among the rates that meet every source's token
target, entropy balancing picks those closest to 1 by minimising the sum of r log r - r (Hainmueller, "Entropy
balancing for causal effects", 2012). The rates are exponentially tilted, r = min(cap, exp(tilt * size)), where the
tilts minimise a convex dual whose gradient is each source's expected tokens minus its target. Long documents are thus
dropped first when downsampling and repeated first when upsampling, so as few documents as possible are affected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from feedweir.functions.binding import complex_lit
from feedweir.llm.rows import WORD_PATTERN, pack_row, unpack_row
from feedweir.operators.joins import estimate_size_bytes, lookup
from feedweir.operators.ordered import with_row_number
from feedweir.sources.scratch import Scratch, pin

# Newton's method stops when every source is within this relative tolerance of its target.
TOLERANCE = 1e-6
MAX_ITERATIONS = 100

# Rounding buckets each source's documents and selects whole buckets. Cumulative sums are computed per bucket group.
BUCKETS_PER_GROUP = 256
NUM_BUCKETS = BUCKETS_PER_GROUP**2

# Takes one row per `source`, with its `source_size`, and adds `weight`.
type Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including the null source, get `default_weight`."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    source_weight = try_element_at(
        complex_lit(dict(weights), "map<string, double>"), col("source")
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(source_weight, lit(float(default_weight)))
    )


def cycled_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by name, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources, "rank", asc_nulls_last("source"), at_most=sources.count()
        )
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(complex_lit(list(weights), "array<double>"), index)
        ).drop("rank")

    return assign_weights


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each document's `size`, sampling `rate` and integer `copies`, plus its `source_size` and source `target`.

    A budget of `total_share` times the corpus size is allocated to sources by weight. Targets are capped at
    `max_copies` times the source size, and the excess is redistributed by weight. Each target is met to within half a
    bucket (half a document, until a source has tens of thousands). `size` defaults to the word count of `text`.

    Null is treated as a regular source. A null or negative size counts as 0, and such a document gets one copy
    unless its source has zero weight. Sampling depends only on ID, size and `seed`, so reruns are deterministic and
    duplicate rows get the same number of copies.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "total_share must not be negative, and max_copies must be at least 1"
        )
    packed = pack_row(
        docs,
        key=struct(col(source).alias("source")),
        size=greatest(word_count("text") if size is None else size, lit(0)).cast(
            "long"
        ),
        luck=xxhash64(doc_id, lit(seed)),
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(packed.drop("row"))
        histogram = scratch.keep(
            doc_sizes.groupBy("key", "size").agg(
                (count("*") * col("size")).alias("tokens")
            )
        )
        totals = histogram.groupBy("key").agg(F.sum("tokens").alias("source_size"))
        sources = scratch.keep(weights(totals.withColumn("source", col("key.source"))))
        tilts = _solve_tilts(
            histogram,
            _allocate_targets(sources, total_share, max_copies),
            max_copies,
            scratch,
        )
        cutoff_buckets = _find_cutoff_buckets(
            _with_rate_and_bucket(lookup(doc_sizes, tilts, ["key"]), max_copies)
        )
        plan = pin(tilts.join(cutoff_buckets, "key"))

    with_rates = _with_rate_and_bucket(lookup(packed, plan, ["key"]), max_copies)
    output_cols = {
        name: col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unpack_row(
        with_rates,
        **output_cols,
        copies=expr("CAST(floor(rate) + if(lot <= last_lot, 1, 0) AS int)"),
    )


def mix_corpus(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the resampled corpus, emitting each input row as many times as `plan_mix` specifies for `options`."""
    size = options.pop("size", None)
    doc_id = options.pop("doc_id", "doc_id")
    source = options.pop("source", "source")
    packed = pack_row(
        docs,
        doc_id=col(doc_id),
        source=col(source),
        size=word_count("text") if size is None else size,
    )
    plan = plan_mix(packed, weights, size=col("size"), **options)
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _allocate_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Add `target` by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    capacity = col("source_size") * float(max_copies)
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * tokens_per_weight >= capacity
        remaining = F.sum("source_size") * total_share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        estimate, num_capped = sources.agg(
            try_divide(remaining, uncapped_weight), count_if(is_capped)
        ).first()
        if estimate is None or num_capped == prev_num_capped:
            return sources.withColumn(
                "target", least(capacity, col("weight") * tokens_per_weight)
            )
        tokens_per_weight = max(tokens_per_weight, estimate)
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    log_rate = col("tilt") * col("size")
    return when(log_rate >= math.log(max_copies), float(max_copies)).otherwise(
        exp(log_rate)
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, scratch: Scratch
) -> DataFrame:
    """Solve for each source's `tilt` with Newton's method, using token counts per `key` and `size`.

    Each document has one source, so the dual's Hessian is diagonal and a single aggregation updates all sources.
    Steps are computed in log space to keep the exponential stable. If the cap makes a step overshoot the
    [`low`, `high`] bracket from earlier iterations, the solver falls back to bisection.
    """
    # Sizes are at least 1, so the tilt lies between 0 and log(target / source_size).
    tilt_bound = expr(
        "if(source_size = 0, 0D, log(greatest(target / source_size, 1e-300)))"
    )
    is_at_bound = expr(f"target = 0 OR target >= source_size * {max_copies}")
    state = targets.select("key", "source_size", "weight", "target").withColumns(
        {
            "tilt": when(is_at_bound, tilt_bound).otherwise(0.0),
            "low": least(tilt_bound, lit(0.0)),
            "high": greatest(tilt_bound, lit(0.0)),
        }
    )
    columns = state.columns
    rate = _sampling_rate(max_copies)
    moments = (
        F.sum(col("tokens") * rate).alias("expected"),
        F.sum(when(rate < max_copies, rate * col("tokens") * col("size"))).alias(
            "curvature"
        ),
    )
    state = scratch.keep(state.withColumn("open", lit(True)))
    state_bytes = estimate_size_bytes(state)
    for _ in range(MAX_ITERATIONS):
        with_moments = (
            lookup(histogram, state, ["key"], table_bytes=state_bytes)
            .groupBy(*columns)
            .agg(*moments)
        )
        updated = with_moments.withColumns(
            {
                "open": ~is_at_bound
                & expr(f"abs(expected - target) > {TOLERANCE} * target"),
                "low": expr("if(expected < target, tilt, low)"),
                "high": expr("if(expected > target, tilt, high)"),
                "step": expr(
                    "tilt + log(try_divide(target, expected)) * try_divide(expected, curvature)"
                ),
            }
        )
        tilt = expr(
            "CASE WHEN NOT open THEN tilt WHEN step BETWEEN low AND high THEN step ELSE (low + high) / 2 END"
        )
        state, stats = scratch.measure(
            updated.withColumn("tilt", tilt).select(*columns, "open"),
            open="count_if(open)",
        )
        if not stats["open"]:
            break
    # The rounding step compensates for any residual error in the tilts.
    return state.select("key", "source_size", "weight", "target", "tilt")


def _with_rate_and_bucket(df: DataFrame, max_copies: int) -> DataFrame:
    """Add `rate` and, for documents eligible for an extra copy, the sampling bucket `lot`.

    Buckets follow Pareto order sampling: a document falls in the lower half of the buckets with probability equal
    to the fractional part of its rate.
    """
    rate = (
        when(col("size") == 0, signum("weight"))
        .when(col("target") == 0, 0.0)
        .otherwise(_sampling_rate(max_copies))
    )
    uniform = (shiftrightunsigned(xxhash64("luck", "size"), 12) + 0.5) / 2**52
    fraction = col("rate") % 1
    pareto_rank = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + (1 - uniform) * fraction)
    )
    is_eligible = expr(f"size > 0 AND rate < {max_copies}")
    return df.withColumn("rate", rate).withColumn(
        "lot", when(is_eligible, floor(pareto_rank * NUM_BUCKETS))
    )


def _find_cutoff_buckets(df: DataFrame) -> DataFrame:
    """Find the inclusive cutoff bucket, `last_lot`, that brings each source closest to its target."""
    buckets = df.groupBy("key", "target", "lot").agg(
        expr("sum(floor(rate) * size) AS sure"),
        expr("sum(if(lot IS NULL, 0, size)) AS offered"),
    )
    buckets = buckets.withColumn(
        "shelf", expr(f"coalesce(lot DIV {BUCKETS_PER_GROUP}, -1)")
    )
    source_window = Window.partitionBy("key")
    group_window = Window.partitionBy("key", "shelf")
    group_totals = buckets.groupBy("key", "shelf").agg(
        F.sum("sure").alias("sure"), F.sum("offered").alias("offered")
    )
    offset = (
        F.sum("sure").over(source_window)
        + F.sum("offered").over(source_window.orderBy("shelf"))
        - col("offered")
    )
    buckets = buckets.join(
        group_totals.select("key", "shelf", offset.alias("before")), ["key", "shelf"]
    )
    running_total = col("before") + F.sum("offered").over(group_window.orderBy("lot"))
    flagged = buckets.withColumn(
        "taken",
        (col("offered") > 0) & (running_total - col("offered") / 2 < col("target")),
    )
    return flagged.groupBy("key").agg(
        F.max(when(col("taken"), col("lot"))).alias("last_lot")
    )
