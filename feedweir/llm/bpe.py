"""Byte-level BPE encoding and decoding, run as queries in a per-partition DuckDB database.

Texts are split into words by a regex. Words missing from the partition's cache are expanded into (token, position)
rows, and a recursive query applies the merge table to them (`sql/merge_pairs.sql`). Decoding joins ids
to the vocabulary and aggregates their bytes in order (`sql/decode_tokens.sql`).
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from importlib import resources
from itertools import chain, count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from feedweir.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    limit_arrow_batch_size,
    positions_in_segments,
    chunk_ranges,
)
from feedweir.llm.rows import clean_text

# The standard pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A partition's cache of encoded words is cleared once it reaches roughly this size.
REMEMBERED_BYTES = 64 * 2**20

# The query scans all of a word's rows for each merge, which is quadratic. Words longer than this, such as
# lines of dashes or genome sequences, use an equivalent heap-based merge instead.
LONGEST_QUERIED_WORD = 512

_BYTES_PER_WORD = 130
_IDS_PER_BATCH = 2**18
_MERGE_SQL, _DECODE_SQL = (
    resources.files("feedweir.llm").joinpath("sql", name).read_text(encoding="utf-8")
    for name in ("merge_pairs.sql", "decode_tokens.sql")
)


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-rank mapping and the pattern that splits texts into words. Ranks are also the token ids."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64-encoded token and its rank per line. `folder` defaults to TOKENIZER_DIR."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merges(self) -> pa.Table:
        """Build the merge table: every token pair that concatenates to a token, with that token's rank."""
        ranks = self.ranks
        pairs = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        return pa.table(
            list(np.array(pairs, np.int32).reshape(-1, 3).T.copy()),
            ["left_id", "right_id", "rank"],
        )


def encode_text(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a whole text as token ids, without special tokens. Null or empty text yields an empty array."""
    return _make_codec_udf(vocabulary, Codec.encode, "array<int>")(clean_text(text))


def decoded(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. The result is null if the array is null or contains a null or unknown id."""
    return _make_codec_udf(vocabulary, Codec.decode, "binary")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of a text's token `ids` and their `decoded` bytes, using only one database per partition."""
    return _make_codec_udf(
        vocabulary, Codec.round_trip, "struct<ids: array<int>, decoded: binary>"
    )(clean_text(text))


def tokenize(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add `token_ids` and `n_tokens` columns without a shuffle."""
    with_ids = docs.withColumn("token_ids", encode_text(text, vocabulary))
    return with_ids.withColumn("n_tokens", size("token_ids").cast("long"))


def _make_codec_udf(
    vocabulary: Vocabulary, step: Callable, return_type: str
) -> Callable[..., Column]:
    merges = vocabulary.merges()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary, merges)) as codec:
            for batch in batches:
                yield from step(codec, batch)

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(run, return_type)


class Codec:
    """Per-partition BPE encoder and decoder, with its own DuckDB database and cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary, merges: pa.Table):
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": "1", "temp_directory": ""})
        tokens = pa.table(
            {
                "id": list(self._ranks.values()),
                "digits": [token.hex() for token in self._ranks],
            }
        )
        for name, table in {"merges": merges, "vocabulary": tokens}.items():
            self._database.register("given", table)
            self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._forget()

    def close(self) -> None:
        self._database.close()

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._ids, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def _query(self, sql: str, name: str, **columns: np.ndarray | pa.Array) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for chunk in iter_chunks(texts):
            if (
                _BYTES_PER_WORD * len(self._numbers) + 2 * self._ids.nbytes
                > REMEMBERED_BYTES
            ):
                self._forget()
            words = list(map(self._split, chunk.to_pylist()))
            word_indices = np.fromiter(
                map(self._numbers.__getitem__, chain.from_iterable(words)), np.int64
            )
            self._learn(
                list(
                    islice(
                        reversed(self._numbers), len(self._numbers) - len(self._lengths)
                    )
                )[::-1]
            )

            lengths = self._lengths[word_indices]
            ids = self._ids[
                np.repeat(lengths_to_offsets(self._lengths)[word_indices], lengths)
                + positions_in_segments(lengths)
            ]
            offsets = lengths_to_offsets(lengths)[
                lengths_to_offsets(list(map(len, words)))
            ]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _learn(self, words: list[str]) -> None:
        """Encode and cache new words. A word in the vocabulary stays one token, even if no merges produce it."""
        words_to_query, word_indices, ids = {}, [], []
        for index, word in enumerate(map(str.encode, words)):
            if word not in self._ranks and len(word) <= LONGEST_QUERIED_WORD:
                words_to_query[index] = word
            else:
                word_tokens = (
                    [self._ranks[word]]
                    if word in self._ranks
                    else _bpe_merge_with_heap(word, self._ranks)
                )
                word_indices += [index] * len(word_tokens)
                ids += word_tokens
        merged = self._merged_by_query(words_to_query)
        word_indices = np.append(np.array(word_indices, np.int32), merged["word"])
        ids = np.append(np.array(ids, np.int32), merged["id"])
        self._ids = np.append(self._ids, ids[np.argsort(word_indices, kind="stable")])
        self._lengths = np.append(
            self._lengths, np.bincount(word_indices, minlength=len(words))
        )

    def _merged_by_query(self, words: dict[int, bytes]) -> pa.Table:
        lengths = np.fromiter(map(len, words.values()), np.int64)
        positions = positions_in_segments(lengths).astype(np.int32)
        ids = self._byte_ids[np.frombuffer(b"".join(words.values()), np.uint8)]
        word_indices = np.repeat(np.fromiter(words, np.int32), lengths)
        next_ids = pa.array(np.roll(ids, -1), mask=np.roll(positions, -1) == 0)
        return self._query(
            _MERGE_SQL,
            "new_bytes",
            word=word_indices,
            place=positions,
            id=ids,
            next_id=next_ids,
        )

    def decode(self, sequences: pa.ListArray) -> Iterator[pa.BinaryArray]:
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        for start, end in chunk_ranges(lengths + 1, _IDS_PER_BATCH):
            chunk, counts = sequences[start:end], lengths[start:end]
            row_indices = np.repeat(np.arange(len(chunk), dtype=np.int32), counts)
            positions = positions_in_segments(counts).astype(np.int32)
            result = self._query(
                _DECODE_SQL,
                "given_ids",
                sequence=row_indices,
                place=positions,
                id=chunk.flatten(),
            )
            texts = [b"" if valid else None for valid in chunk.is_valid().to_pylist()]
            for row in result.to_pylist():
                texts[row["sequence"]] = row["decoded"] if row["known"] else None
            yield pa.array(texts, pa.binary())

    def round_trip(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        for ids in self.encode(texts):
            yield pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(list(self.decode(ids)))], ["ids", "decoded"]
            )


def _bpe_merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one word in O(n log n), matching the recursive query. Tokens are spans indexed by start and end."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(middle: int) -> None:
        if (
            0 < middle < len(word)
            and (rank := ranks.get(word[start_by_end[middle] : end_by_start[middle]]))
            is not None
        ):
            heapq.heappush(
                heap, (rank, start_by_end[middle], middle, end_by_start[middle])
            )

    for middle in range(len(word)):
        push_pair(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start)
            push_pair(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
