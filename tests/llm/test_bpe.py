"""Tests that BPE encoding matches tiktoken and decoding restores the original text."""

from __future__ import annotations

import hashlib
import unicodedata
from contextlib import closing
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from feedweir.llm import bpe, queries
from feedweir.llm.bpe import Codec, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    read_input_rows,
    random_text,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(queries.VOCABULARY_FILE)


def encode_with_tiktoken(vocabulary: Vocabulary, texts) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def assert_round_trip(vocabulary: Vocabulary, *batches: list[str]) -> None:
    with closing(Codec(vocabulary, vocabulary.merges())) as codec:
        for texts in batches:
            actual = pa.concat_arrays(
                list(codec.round_trip(pa.array(texts)))
            ).to_pylist()
            assert [row["ids"] for row in actual] == encode_with_tiktoken(
                vocabulary, texts
            )
            assert [row["decoded"].decode() for row in actual] == texts


@pytest.mark.parametrize("remembered_bytes", [0, 2**26])
def test_round_trips_mixed_scripts_whitespace_and_contractions(
    vocabulary, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", remembered_bytes)
    rng = Random(1)
    fragments = (
        "'s 'S 'll the ing aaa 漢字 мир ١٢٣ 42 😀 e\u0301 <|endoftext|> ... ½".split()
    )
    fragments += " \n\t\x1c\x85\xa0\u2003\0"
    assert_round_trip(
        vocabulary,
        *(
            ["".join(rng.choices(fragments, k=n % 30)) for n in range(500)]
            for _ in range(3)
        ),
    )


def test_assigned_unicode_characters_match_tiktoken(vocabulary):
    assigned_chars = [
        char
        for char in map(chr, range(0x20000))
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert_round_trip(vocabulary, [f"{char}'s  {char}" for char in assigned_chars])


@pytest.mark.parametrize("longest_queried_word", [0, 512])
def test_merges_leftmost_on_ties_with_arbitrary_rank_order(
    monkeypatch, longest_queried_word
):
    monkeypatch.setattr(bpe, "LONGEST_QUERIED_WORD", longest_queried_word)
    rng = Random(2)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    texts = ["".join(rng.choices("ab", k=n % 40)) for n in range(600)] + [
        "a" * n for n in range(30)
    ]
    assert_round_trip(
        Vocabulary({token: rank for rank, token in enumerate(tokens)}), texts
    )


def test_tokenizes_edge_case_and_very_long_texts(spark, vocabulary):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "again",
        "again",
        "".join(rng.choices("ACGT", k=30_000)),
        random_text(rng, 300) * 700,
    ]
    tokenized_df = bpe.tokenize(
        with_clashing_columns(create_df(spark, [(None, text) for text in texts])),
        vocabulary,
    )
    assert (
        "Exchange" not in get_physical_plan(tokenized_df)
        and get_physical_plan(tokenized_df).count("run(") == 1
    )
    actual = without_clashing_columns(
        tokenized_df.withColumn("back", bpe.decoded("token_ids", vocabulary))
    )
    expected = zip(texts, encode_with_tiktoken(vocabulary, texts), strict=True)
    assert actual == [
        (None, text, ids, len(ids), (text or "").encode()) for text, ids in expected
    ]
    assert collect_rows(bpe.tokenize(create_df(spark, []), vocabulary)) == []


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = create_df(
        spark,
        [
            (None,),
            ([],),
            ([lead_byte_id],),
            ([lead_byte_id, 10**6],),
            ([None, lead_byte_id],),
        ],
        "ids array<int>",
    )
    assert collect_rows(ids_df.select(bpe.decoded("ids", vocabulary))) == [
        (None,),
        (b"",),
        (b"\xc3",),
        (None,),
        (None,),
    ]


def test_token_digests_query_matches_tiktoken(spark, data_dir, vocabulary):
    docs = read_input_rows(data_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (ids_csv, doc["text"] or "")
            ),
        )
        for doc, ids in zip(
            docs,
            encode_with_tiktoken(vocabulary, [doc["text"] for doc in docs]),
            strict=True,
        )
        for ids_csv in [",".join(map(str, ids))]
    ]
    assert_same_rows(queries.token_digests(spark, data_dir), expected)
