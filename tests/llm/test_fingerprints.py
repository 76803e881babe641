"""Tests that piecewise hashes match a reference implementation and their similarity tracks text overlap."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedweir.llm import fingerprints
from feedweir.llm.fingerprints import (
    edit_distance,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from feedweir.llm.hashing import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows


def byte_by_byte(text: str | None) -> str:
    data = (text or "").encode()
    windows = [
        int.from_bytes(data[max(end - 7, 0) : end]) for end in range(1, len(data) + 1)
    ]
    rolling_hashes = mix64(np.array(windows, np.uint64)).tolist()

    def compute_signature(block_size: int) -> str:
        boundaries, last_end_by_hash = [0], {}
        for end, value in enumerate(rolling_hashes, 1):
            if end == len(data) or (
                value < (2**64 - 1) // block_size
                and end - last_end_by_hash.get(value, -block_size) >= block_size
            ):
                is_oversized = end - boundaries[-1] > 8 * block_size
                while is_oversized and end - boundaries[-1] > 2 * block_size:
                    boundaries.append(
                        min(
                            range(
                                boundaries[-1] + block_size,
                                boundaries[-1] + 2 * block_size,
                            ),
                            key=lambda pos: rolling_hashes[pos - 1],
                        )
                    )
                boundaries.append(end)
                last_end_by_hash[value] = end
        chunk_hashes = [
            sum(rolling_hashes[start:end]) % 2**64
            for start, end in pairwise(boundaries)
        ]
        return bytes(
            fingerprints._ALPHABET[mix64(np.array(chunk_hashes, np.uint64)) % 64]
        ).decode()

    block_size = 3
    while block_size * 64 < len(data):
        block_size *= 2
    while block_size > 3 and len(compute_signature(block_size)) < 32:
        block_size //= 2
    while (
        max(len(compute_signature(block_size)), len(compute_signature(2 * block_size)))
        > 128
    ):
        block_size *= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_fingerprint_is_independent_of_other_rows_in_batch():
    rng = Random(1)
    texts = [
        random_text(rng, 2_000)[: rng.choice([0, 1, 6, 7, 8, 192, 193, 9_000])]
        for _ in range(100)
    ]
    texts += [random_text(rng, 2) * 900 for _ in range(10)]
    assert fingerprints._compute_fingerprints(
        pa.array(["before", *texts])[1:]
    ).to_pylist() == list(map(byte_by_byte, texts))


def test_fingerprints_edge_case_and_very_long_texts(spark):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(Random(2), 60_000)]
    ]
    fingerprints_df = with_fingerprints(with_clashing_columns(create_df(spark, rows)))
    assert "Exchange" not in get_physical_plan(fingerprints_df)
    assert without_clashing_columns(fingerprints_df) == [
        (*row, byte_by_byte(row[1])) for row in rows
    ]
    assert (
        byte_by_byte(None) == "3::"
        and collect_rows(with_fingerprints(create_df(spark, []))) == []
    )


def test_similarity_decreases_with_larger_edits(spark):
    rng = Random(3)
    rows = []
    for text, other in (
        (random_text(rng, n), random_text(rng, n)) for n in range(100, 3_000, 50)
    ):
        mid = len(text) // 2
        variants = [
            text,
            f"new {text[:mid]} middle {text[mid:]}",
            text[:mid] + other[mid:],
            other,
            text * 9,
        ]
        rows += [(kind, text, variant) for kind, variant in enumerate(variants)]
    pairs_df = create_df(spark, rows, "kind int, a string, b string")
    scores_df = (
        pairs_df.withColumn(
            "near", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        )
        .groupBy("kind")
        .avg("near")
    )
    assert [score for _, score in sorted(collect_rows(scores_df))] == pytest.approx(
        [1, 0.95, 0.55, 0, 0], abs=0.06
    )


def likeness_of(*texts: str) -> float:
    return fingerprints._compare_fingerprints(
        *fingerprints.fingerprints_of(pa.array(texts)).to_pylist()
    )


@pytest.mark.parametrize("repeated_words", [1, 2, 5, 12])
def test_suffix_after_repetitive_prefix_affects_similarity(repeated_words):
    rng = Random(5)
    for _ in range(100):
        prefix = ((random_text(rng, repeated_words) + " ") * 2_000)[:4_000]
        suffix, other_suffix = (random_text(rng, 1_000)[:4_000] for _ in range(2))
        assert 0.25 < likeness_of(prefix + suffix, prefix + other_suffix) < 0.9
        assert likeness_of(prefix * 2, prefix + other_suffix) < 0.9
        assert likeness_of(prefix + suffix, f"new {prefix}{suffix}") > 0.9


def test_block_size_increases_when_text_has_too_many_chunks():
    # Build the text from windows that all trigger a chunk boundary at the initial block size for its length.
    windows = [f"{number:07}" for number in range(20_000)]
    hashes = mix64(
        np.array([int.from_bytes(window.encode()) for window in windows], np.uint64)
    )
    trigger_windows = [
        window
        for window, value in zip(windows, hashes.tolist(), strict=True)
        if value < 2**64 // 48
    ]
    text = "".join(trigger_windows[:300])
    (actual,) = fingerprints.fingerprints_of(pa.array([text])).to_pylist()
    assert actual == byte_by_byte(text) and int(actual.partition(":")[0]) > 48
    assert (
        0.3
        < likeness_of(
            text, "".join(trigger_windows[:150] + trigger_windows[299:149:-1])
        )
        < 0.7
    )


def test_similarity_requires_common_block_size_and_non_null_fingerprints(spark):
    pairs = [
        ("3:abcd:wxyz", "6:wxyz:q"),
        ("3:abcd:ab", "12:abcd:ab"),
        ("3::", "3::"),
        ("3::", "3:a:a"),
        (None, "3::"),
    ]
    scores_df = create_df(spark, pairs, "a string, b string").select(
        fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    )
    assert collect_rows(scores_df) == [(score, score) for score in (1, 0, 1, 0, None)]


def test_edit_distance_matches_dynamic_programming_reference():
    rng = Random(4)
    for _ in range(200):
        left, right = (
            "".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(2)
        )
        row = list(range(len(right) + 1))
        for left_char in left:
            prev_row, row = row, [row[0] + 1]
            for j, right_char in enumerate(right):
                row.append(
                    prev_row[j]
                    if left_char == right_char
                    else 1 + min(prev_row[j + 1], row[-1])
                )
        assert edit_distance(left, right) == row[-1]


def test_similarity_is_null_for_malformed_fingerprints(spark):
    # These values are intentionally malformed.
    malformed = [
        "",
        "3:abc",
        "x:abc:ab",
        "0:abc:ab",
        "3:a:b:c",
        "3:" + "a" * 10_000 + ":",
    ]
    pairs = [(value, "3:abc:ab") for value in malformed] + [
        ("3:abc:ab", ""),
        ("", ""),
        ("3:abc:ab", "3:abc:ab"),
    ]
    scores_df = create_df(spark, pairs, "one string, other string").select(
        fingerprint_similarity("one", "other")
    )
    assert [score for (score,) in scores_df.collect()] == [None] * (len(pairs) - 1) + [
        1
    ]
