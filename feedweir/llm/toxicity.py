"""Toxicity scoring with class-conditional Kneser-Ney language models.

One trigram model is trained on toxic texts and one on ordinary texts, and a text is scored by the difference between
its per-word log-likelihoods. Each model backs off from its own trigrams to its own continuation counts and then to
shared continuation counts, so a feature that is rare in one class gets a low but non-zero probability there.

Both models use the same closed vocabulary of features: the word pairs, words and stems whose document frequency
depends on the class. All other words map to a single out-of-vocabulary token. As separate tokens, they would each add
a little noise about language or topic, and together they would outweigh the few words that make a text toxic.

A small model is copied to every task. A large model stays in Spark tables that are joined to each text's n-gram
counts. Both produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
)

from feedweir.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    batch_by_weight,
    map_batches,
    map_texts,
    positions_in_segments,
    chunk_ranges,
)
from feedweir.llm.hashing import (
    GOLDEN_RATIO_64,
    mix64,
    prefix_hashes,
    dictionary_encode_words,
)
from feedweir.llm.rows import clean_text, pack_row, unpack_row
from feedweir.operators.joins import lookup, union_all
from feedweir.sources.scratch import Scratch, pin

NGRAM_ORDER = 3
DISCOUNT = 0.75
STEM_BYTES = range(3, 11)

# Scripts written without spaces. Each character is treated as a word, and word pairs capture longer terms.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)

# A feature is added to the vocabulary if it is at least MIN_RATIO times as frequent in toxic texts and the G-test
# statistic of its document counts is at least MIN_EVIDENCE (a p-value of about 0.0001).
MIN_RATIO = 4
MIN_EVIDENCE = 15

# Tables store an n-gram as an array of tokens. In memory it is packed into one integer with this many bits per
# token, with the last token in the lowest bits.
_TOKEN_BITS = 21
_START, _OTHER, _FIRST_EXPRESSION = 0, 1, 2

_CLASSES = ("ordinary", "toxic")
_BY_EVIDENCE = [("evidence", "descending"), ("key", "ascending")]
_CHUNK_BYTES, _KEYS_AT_ONCE = 2**18, 2**20

type _KeysOf = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class NgramWeights:
    """Both models' weights for one n-gram order: discounted probabilities by n-gram and backoff weights by context."""

    grams: pd.Index
    discounted: np.ndarray
    contexts: pd.Index
    left_over: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """In-memory model. Weight arrays have one column per class (ordinary, toxic) and a last row for unseen keys."""

    vocabulary: pd.Index
    shared: np.ndarray
    orders: tuple[NgramWeights, ...]
    prior_log_odds: float

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-class log-likelihoods and the word count of each text."""
        ngrams, word_counts = _extract_ngrams(self.vocabulary, texts)
        codes, distinct_ngrams = pd.factorize(ngrams)
        cumulative_sums = np.cumsum(
            np.log(self.probabilities(distinct_ngrams))[codes], axis=0
        )
        return (
            np.diff(
                np.vstack([[0, 0], cumulative_sums])[lengths_to_offsets(word_counts)],
                axis=0,
            ),
            word_counts,
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each n-gram's last token given its context."""
        probabilities = self.shared[_last_tokens(ngrams, 1), None]
        for order, weights in enumerate(self.orders, 1):
            discounted = weights.discounted[
                weights.grams.get_indexer(_last_tokens(ngrams, order))
            ]
            backoff = weights.left_over[
                weights.contexts.get_indexer(_last_tokens(ngrams, order) >> _TOKEN_BITS)
            ]
            probabilities = discounted + backoff * probabilities
        return probabilities


@dataclass(frozen=True)
class ToxicityTables:
    """Table-backed model of any size, valid for the lifetime of the Spark session.

    If the vocabulary is also a table, a feature's token is its hash rather than its vocabulary index.
    """

    vocabulary: pd.Index | DataFrame
    shared: DataFrame
    unseen_share: float
    discounted: DataFrame
    left_over: DataFrame
    prior_log_odds: float

    def log_likelihoods(self, texts: DataFrame, scratch: Scratch) -> DataFrame:
        """Return `words` and the `ordinary` and `toxic` log-likelihoods per `text_id`, omitting texts with no words."""
        ngram_counts = scratch.keep(_count_ngrams(texts, self.vocabulary, "text_id"))
        probabilities = self.probabilities(
            ngram_counts.select("gram").distinct(), scratch
        )
        sum_exprs = (expr(f"sum(times * ln({name})) AS {name}") for name in _CLASSES)
        return (
            lookup(ngram_counts, probabilities, ["gram"])
            .groupBy("text_id")
            .agg(F.sum("times").alias("words"), *sum_exprs)
        )

    def probabilities(self, ngrams: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the `ordinary` and `toxic` probability of each `gram`'s last token given its context."""
        result = lookup(
            ngrams.withColumn("token", element_at("gram", -1)), self.shared, ["token"]
        )
        result = result.select(
            "gram",
            *(
                coalesce("share", lit(self.unseen_share)).alias(name)
                for name in _CLASSES
            ),
        )
        interpolation_exprs = [
            f"coalesce(own.{name}, 0) + coalesce(left_over.{name}, 1) * {name} AS {name}"
            for name in _CLASSES
        ]
        for order in range(1, NGRAM_ORDER + 1):
            discounted = self.discounted.select(
                col("gram").alias("suffix"), struct(*_CLASSES).alias("own")
            )
            backoff = self.left_over.select(
                "context", struct(*_CLASSES).alias("left_over")
            )
            result = result.withColumn("suffix", _suffix(order)).withColumn(
                "context", _context("suffix")
            )
            result = lookup(
                result, discounted.where(size("suffix") == order), ["suffix"]
            )
            result = lookup(
                result, backoff.where(size("context") == order - 1), ["context"]
            )
            result = scratch.keep(result.selectExpr("gram", *interpolation_exprs))
        return result


def fit_toxicity(
    examples: DataFrame,
    max_vocabulary: int = 200_000,
    max_grams: int = 1_000_000,
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel | ToxicityTables:
    """Fit both class models on all examples, ignoring rows whose label is neither 0 nor 1.

    The model includes every selected feature and every n-gram. It is held in memory if their counts are within
    `max_vocabulary` and `max_grams`, and in tables otherwise; scores are the same either way.
    If either class has no examples, the model gives every text roughly the same score.
    """
    if max_vocabulary > 2**_TOKEN_BITS - _FIRST_EXPRESSION:
        raise ValueError(
            f"max_vocabulary can be {2**_TOKEN_BITS - _FIRST_EXPRESSION} at most"
        )
    label_value = col(label).try_cast("double")
    examples = examples.where(label_value.isin(0, 1)).select(
        (label_value == 1).alias("is_toxic"), clean_text(text).alias("text")
    )
    examples = examples.withColumn("text_id", monotonically_increasing_id())
    with Scratch(examples.sparkSession) as scratch:
        examples, class_counts = scratch.measure(
            examples, toxic="count_if(is_toxic)", ordinary="count_if(NOT is_toxic)"
        )
        prior_log_odds = math.log(
            (class_counts["toxic"] + 1) / (class_counts["ordinary"] + 1)
        )
        # Most features never occur in a toxic text. They cannot be selected and only contribute to the totals.
        candidates = _count_keys_by_class(
            examples, lambda texts: _distinct_features_per_text(texts)[0]
        ).where("toxic > 0")
        selected_features = _select_toxic_features(scratch.keep(candidates))
        num_features = selected_features.count()
        if num_features <= max_vocabulary:
            vocabulary = pd.Index(
                selected_features.toArrow().sort_by(_BY_EVIDENCE)["key"].to_numpy()
            )
        else:
            vocabulary = pin(selected_features.select("key"))
        counts = scratch.keep(_count_ngrams_by_class(examples, vocabulary))
        ngrams = scratch.keep(_add_continuation_counts(counts))
        shared_probs, unseen_prob = _shared_distribution(ngrams, num_features)
        num_ngrams = ngrams.count()
        discounted = _discounted_probabilities(ngrams, num_ngrams)
        if num_features <= max_vocabulary and num_ngrams <= max_grams:
            return _build_in_memory_model(
                vocabulary,
                shared_probs.toArrow(),
                unseen_prob,
                discounted.toArrow(),
                prior_log_odds,
            )
        discounted = pin(discounted)
        backoff = discounted.groupBy(_context("gram")).agg(
            *((1 - F.sum(name)).alias(name) for name in _CLASSES)
        )
        return ToxicityTables(
            vocabulary,
            pin(shared_probs),
            unseen_prob,
            discounted,
            pin(backoff),
            prior_log_odds,
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | ToxicityTables,
    passage_words: int = 200,
    text: str = "text",
) -> DataFrame:
    """Add a `toxicity` score between 0 and 1. An in-memory model requires no shuffle.

    The score is the posterior probability of the toxic class, with the whole text's log-likelihoods normalised to
    `passage_words` words. Shorter texts are not scaled up, so null and empty texts get the class prior.
    """
    if isinstance(model, ToxicityTables):
        return _score_by_joins(docs, model, passage_words, text)

    def score_batch(texts: pa.Array) -> pa.Array:
        log_likelihoods, word_counts = model.log_likelihoods(texts)
        log_ratio = (
            (log_likelihoods[:, 1] - log_likelihoods[:, 0])
            * passage_words
            / np.maximum(word_counts, passage_words)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_ratio - model.prior_log_odds)))

    return docs.withColumn("toxicity", map_texts(text, score_batch, "double"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | ToxicityTables,
    threshold: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`, with their columns unchanged."""
    scored = score_toxicity(
        docs.select(struct("*").alias("row"), col(text).alias("text")), model
    )
    return scored.where(col("toxicity") < threshold).select("row.*")


def _score_by_joins(
    docs: DataFrame, model: ToxicityTables, passage_words: int, text: str
) -> DataFrame:
    """Score each distinct text once, then join the scores back to the rows on the text digest."""
    packed = pack_row(docs, text=clean_text(text)).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    log_ratio = (
        expr("toxic - ordinary") * passage_words / greatest("words", lit(passage_words))
    )
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.keep(
            packed.drop("row")
            .distinct()
            .withColumn("text_id", monotonically_increasing_id())
        )
        scores = model.log_likelihoods(texts, scratch).join(
            texts.drop("text"), "text_id"
        )
        scores = pin(scores.select("digest", log_ratio.alias("evidence")))
    log_odds = coalesce("evidence", lit(0.0)) + model.prior_log_odds
    return unpack_row(
        lookup(packed.drop("text"), scores, ["digest"]),
        toxicity=1 / (1 + exp(-log_odds)),
    )


@dataclass(frozen=True)
class _FeatureHashes:
    """Stem, word and word-pair hashes for a batch of texts."""

    codes: np.ndarray
    counts: np.ndarray
    # One row per distinct word, from its shortest stem to the whole word; 0 where the word is too short for a stem.
    forms: np.ndarray
    # Hash of the word pair ending at each word; 0 for the first word of a text.
    pairs: np.ndarray


def _hash_features(texts: pa.Array) -> _FeatureHashes:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    words = dictionary_encode_words(
        pc.ascii_split_whitespace(
            pc.replace_substring_regex(normalised, _UNSPACED_SCRIPTS, r" \0 ")
        )
    )
    prefixes, offsets = prefix_hashes(words.distinct)
    stem_ends = offsets[:-1, None] + np.array(STEM_BYTES)
    stem_hashes = np.where(
        stem_ends < offsets[1:, None],
        prefixes.take(stem_ends - 1, mode="clip"),
        np.uint64(0),
    )
    word_hashes = mix64(prefixes[offsets[1:] - 1])
    hash_sequence = word_hashes[words.codes]
    pair_hashes = np.where(
        positions_in_segments(words.counts) > 0,
        np.roll(hash_sequence, 1) * GOLDEN_RATIO_64 + hash_sequence,
        np.uint64(0),
    )
    return _FeatureHashes(
        words.codes,
        words.counts,
        np.column_stack([stem_hashes, word_hashes]).view(np.int64),
        pair_hashes.view(np.int64),
    )


def _distinct_features_per_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes, deduplicated within each text, and the text index of each."""
    features = _hash_features(texts)
    text_indices = np.repeat(np.arange(len(texts)), features.counts)
    word_text_indices, word_codes = np.divmod(
        pd.unique(text_indices * len(features.forms) + features.codes),
        max(len(features.forms), 1),
    )
    keys = np.append(features.forms[word_codes], features.pairs)
    text_indices = np.append(
        np.repeat(word_text_indices, features.forms.shape[1]), text_indices
    )[keys != 0]
    keys = keys[keys != 0]
    is_first = ~pd.Series(keys + text_indices).duplicated().to_numpy()
    return keys[is_first], text_indices[is_first]


def _tokenize(
    vocabulary: pd.Index, texts: pa.Array
) -> tuple[list[np.ndarray], np.ndarray]:
    """Map each word to its longest vocabulary feature. Return one token array per lag and each text's word count."""
    features = _hash_features(texts)
    tokens = np.full(len(features.forms), _OTHER)
    for form in features.forms.T:
        vocab_indices = vocabulary.get_indexer(form)
        tokens = np.where(vocab_indices >= 0, vocab_indices + _FIRST_EXPRESSION, tokens)
    vocab_indices = vocabulary.get_indexer(features.pairs)
    tokens = np.where(
        vocab_indices >= 0, vocab_indices + _FIRST_EXPRESSION, tokens[features.codes]
    )
    positions = positions_in_segments(features.counts)
    return [
        np.where(positions >= lag, np.roll(tokens, lag), _START)
        for lag in range(NGRAM_ORDER)
    ], features.counts


def _extract_ngrams(
    vocabulary: pd.Index, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each word, and each text's word count."""
    tokens, word_counts = _tokenize(vocabulary, texts)
    return (
        sum(token << lag * _TOKEN_BITS for lag, token in enumerate(tokens)),
        word_counts,
    )


def _row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy() + 1, _CHUNK_BYTES
        ):
            yield batch[start:end]


def _with_known_features(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a `known` column with the vocabulary features in each text, which are sufficient to tokenize it."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _row_chunks(batches):
            keys, text_indices = _distinct_features_per_text(chunk["text"])
            yield pa.record_batch(
                {"text_id": chunk["text_id"].take(text_indices), "key": keys}
            )

    features = map_batches(
        texts.select("text_id", "text"), extract_features, "text_id long, key long"
    )
    known_features = (
        lookup(features, vocabulary, ["key"], "left_semi")
        .groupBy("text_id")
        .agg(collect_list("key").alias("known"))
    )
    return texts.join(known_features, "text_id", "left")


def _count_ngrams(
    texts: DataFrame, vocabulary: pd.Index | DataFrame, group_col: str
) -> DataFrame:
    """Count each `gram` per `group_col` value as `times`. Groups with several texts may yield partial counts."""
    local_vocabulary = None if isinstance(vocabulary, DataFrame) else vocabulary
    lag_cols = [f"back_{lag}" for lag in range(NGRAM_ORDER)]

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _row_chunks(batches):
            chunk_vocabulary = (
                pd.Index(chunk["known"].flatten().unique().to_numpy())
                if local_vocabulary is None
                else local_vocabulary
            )
            tokens, word_counts = _tokenize(chunk_vocabulary, chunk["text"])
            if local_vocabulary is None:
                tokens = np.append([_START, _OTHER], chunk_vocabulary)[np.array(tokens)]
            group_keys = chunk[group_col].take(
                np.repeat(np.arange(len(chunk)), word_counts)
            )
            groups = pa.table([group_keys, *tokens], [group_col, *lag_cols]).group_by(
                [group_col, *lag_cols], use_threads=False
            )
            yield from groups.aggregate([([], "count_all")]).select(
                [group_col, *lag_cols, "count_all"]
            ).to_batches()

    schema = ", ".join(
        [
            f"{group_col} {dict(texts.dtypes)[group_col]}",
            *(f"{name} long" for name in [*lag_cols, "count_all"]),
        ]
    )
    partial_counts = map_batches(
        _with_known_features(texts, vocabulary) if local_vocabulary is None else texts,
        count_batch_ngrams,
        schema,
    )
    return partial_counts.select(
        group_col,
        array(*reversed(lag_cols)).alias("gram"),
        col("count_all").alias("times"),
    )


def _last_tokens(ngrams: np.ndarray, num_tokens: int) -> np.ndarray:
    return ngrams & (2 ** (num_tokens * _TOKEN_BITS) - 1)


def _count_keys_by_class(examples: DataFrame, keys_of: _KeysOf) -> DataFrame:
    """Count each `key` produced by `keys_of` in `ordinary` and `toxic` texts. The null key holds the totals."""
    partial_counts = map_batches(
        examples,
        partial(_count_keys, keys_of),
        "key long, is_toxic boolean, times long",
    )
    return _sum_by_class(partial_counts, "key")


def _count_ngrams_by_class(
    examples: DataFrame, vocabulary: pd.Index | DataFrame
) -> DataFrame:
    """Count the occurrences of each `gram` in `ordinary` and `toxic` texts."""
    if isinstance(vocabulary, DataFrame):
        return _sum_by_class(_count_ngrams(examples, vocabulary, "is_toxic"), "gram")
    counts = _count_keys_by_class(
        examples, lambda texts: _extract_ngrams(vocabulary, texts)[0]
    ).dropna(subset="key")
    tokens = (
        shiftright("key", lag * _TOKEN_BITS) % 2**_TOKEN_BITS
        for lag in reversed(range(NGRAM_ORDER))
    )
    return counts.select(array(*tokens).alias("gram"), *_CLASSES)


def _sum_by_class(partial_counts: DataFrame, key: str) -> DataFrame:
    return partial_counts.groupBy(key).agg(
        expr("sum(if(is_toxic, 0, times)) AS ordinary"),
        expr("sum(if(is_toxic, times, 0)) AS toxic"),
    )


def _count_keys(
    keys_of: _KeysOf, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labelled_keys = (
        (is_toxic, keys_of(texts))
        for batch in batches
        for is_toxic in (False, True)
        for texts in iter_chunks(
            batch["text"].filter(pc.equal(batch["is_toxic"], is_toxic)), _CHUNK_BYTES
        )
    )
    for chunks in batch_by_weight(
        labelled_keys, lambda chunk: len(chunk[1]), _KEYS_AT_ONCE
    ):
        for is_toxic in {label for label, _ in chunks}:
            class_keys = np.concatenate(
                [keys for label, keys in chunks if label == is_toxic]
            )
            keys, counts = np.unique(class_keys, return_counts=True)
            yield pa.record_batch(
                {"key": keys, "is_toxic": np.full(len(keys), is_toxic), "times": counts}
            )
            yield pa.record_batch(
                {
                    "key": pa.nulls(1, pa.int64()),
                    "is_toxic": [is_toxic],
                    "times": [len(class_keys)],
                }
            )


def _select_toxic_features(counts: DataFrame) -> DataFrame:
    """Return `key` and `evidence` (the G statistic) for features significantly more frequent in toxic texts."""
    ordinary_total, toxic_total = (
        counts.where("key IS NULL").agg(F.sum("ordinary"), F.sum("toxic")).first()
    )
    if not ordinary_total or not toxic_total:
        return counts.selectExpr("key", "0D AS evidence").limit(0)
    toxic_fraction = toxic_total / (toxic_total + ordinary_total)
    g_test_terms = (
        coalesce(
            col(name) * log(col(name) / expr("toxic + ordinary") / expected), lit(0)
        )
        for name, expected in (
            ("toxic", toxic_fraction),
            ("ordinary", 1 - toxic_fraction),
        )
    )
    selected = counts.dropna(subset="key").where(
        col("toxic") / toxic_total >= MIN_RATIO * col("ordinary") / ordinary_total
    )
    selected = selected.withColumn("evidence", 2 * sum(g_test_terms)).where(
        col("evidence") >= MIN_EVIDENCE
    )
    return selected.select("key", "evidence")


def _suffix(num_tokens: int) -> Column:
    return F.slice("gram", -num_tokens, num_tokens).alias("gram")


def _context(ngram_col: str) -> Column:
    return F.slice(ngram_col, 1, size(ngram_col) - 1).alias("context")


def _add_continuation_counts(counts: DataFrame) -> DataFrame:
    """Append the lower-order n-grams with their continuation counts (the number of distinct preceding tokens)."""
    counts_by_order = [counts]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        continuation_counts = (count_if(col(name) > 0).alias(name) for name in _CLASSES)
        counts_by_order.append(
            counts_by_order[-1].groupBy(_suffix(order)).agg(*continuation_counts)
        )
    return union_all(counts_by_order)


def _shared_distribution(
    ngrams: DataFrame, num_features: int
) -> tuple[DataFrame, float]:
    """Return each `token`'s continuation probability (`share`) over both classes, and the unseen-token probability.

    Add-one smoothing gives every token except the start token a non-zero probability.
    """
    bigrams = ngrams.where(size("gram") == 2)
    total = bigrams.count() + num_features + _FIRST_EXPRESSION - 1
    continuation_counts = bigrams.groupBy(element_at("gram", -1).alias("token")).count()
    return (
        continuation_counts.select(
            "token", ((col("count") + 1) / total).alias("share")
        ),
        1 / total,
    )


def _discounted_probabilities(ngrams: DataFrame, num_ngrams: int) -> DataFrame:
    """Return the per-class discounted probability of each `gram`."""
    ngrams = ngrams.select("*", _context("gram"))
    totals = ngrams.groupBy("context").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _CLASSES)
    )
    prob_exprs = (
        f"coalesce(try_divide(greatest({name} - {DISCOUNT}D, 0), all_{name}), 0) AS {name}"
        for name in _CLASSES
    )
    return lookup(ngrams, totals, ["context"], table_rows=num_ngrams).selectExpr(
        "gram", *prob_exprs
    )


def _build_in_memory_model(
    vocabulary: pd.Index,
    shared_probs: pa.Table,
    unseen_prob: float,
    discounted: pa.Table,
    prior_log_odds: float,
) -> ToxicityModel:
    token_probs = np.full(len(vocabulary) + _FIRST_EXPRESSION, unseen_prob)
    token_probs[shared_probs["token"].to_numpy()] = shared_probs["share"].to_numpy()
    token_probs[_START] = 0
    weights_by_order = tuple(
        _build_ngram_weights(discounted, order) for order in range(1, NGRAM_ORDER + 1)
    )
    return ToxicityModel(vocabulary, token_probs, weights_by_order, prior_log_odds)


def _build_ngram_weights(table: pa.Table, order: int) -> NgramWeights:
    table = table.filter(pc.list_value_length(pc.field("gram")) == order)
    tokens = pc.list_flatten(table["gram"]).to_numpy().reshape(-1, order)
    ngrams = (tokens[:, ::-1] << np.arange(order) * _TOKEN_BITS).sum(axis=1)
    # Sort so that floating-point rounding in the sums below is deterministic across runs.
    table = table.take(ngrams.argsort())
    ngrams = np.sort(ngrams)
    discounted = np.column_stack(
        [table["ordinary"].to_numpy(), table["toxic"].to_numpy()]
    )
    contexts, context_indices = np.unique(ngrams >> _TOKEN_BITS, return_inverse=True)
    backoff = np.ones((len(contexts) + 1, 2))
    np.subtract.at(backoff, context_indices, discounted)
    return NgramWeights(
        pd.Index(ngrams), np.vstack([discounted, [0, 0]]), pd.Index(contexts), backoff
    )
