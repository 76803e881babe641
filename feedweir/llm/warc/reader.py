"""Read packaged web archives without extracting them.

Each step returns a DataFrame: packages, their members, the indexed byte ranges, and the records in those ranges.
Filter the index before reading to fetch only the records you need. Large packages are split across tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, first, floor, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from feedweir.llm.batches import iter_rows, batch_by_weight
from feedweir.llm.warc.package import STORED, Member, iter_content, iter_members
from feedweir.llm.warc.records import RECORD_SCHEMA, parse_index_entries, parse_records
from feedweir.llm.warc.writer import MANIFEST
from feedweir.operators.joins import lookup
from feedweir.sources.files import Folder
from feedweir.sources.scratch import pin

# Ranges that start in the same split of this many bytes are read sequentially by one task.
SPLIT_BYTES = 8 * 2**20

# Read-ahead buffer size, so that adjacent ranges in a package share a request.
WINDOW_BYTES = 2**18

_WARC_PATTERN = re.compile(r"\.warc(\.gz)?$")
_INDEX_PATTERN = re.compile(r"\.cdxj?(\.gz)?$")
_MEMBER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "name": pa.string(),
        "method": pa.int32(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_RANGE_SCHEMA = _MEMBER_SCHEMA.append(pa.field("url", pa.string())).append(
    pa.field("mime", pa.string())
)
_LOCATED_RECORD_SCHEMA = pa.schema(
    [_MEMBER_SCHEMA.field("path"), _MEMBER_SCHEMA.field("offset"), *RECORD_SCHEMA]
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List each package's `path` from the folder's manifest, falling back to its `.wacz` and `.zip` files."""
    if Folder(spark, folder).has(MANIFEST):
        return spark.read.schema("path string").parquet(f"{folder}/{MANIFEST}")
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select(
        regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("path")
    )


def list_members(packages: DataFrame) -> DataFrame:
    """List each member's package `path`, `name`, compression `method`, and byte `offset` and `size`."""

    def iter_member_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            with _open_package(row["path"]) as file:
                yield from (row | member._asdict() for member in iter_members(file))

    return _flat_map_rows(
        packages.select("path").repartition("path"), iter_member_rows, _MEMBER_SCHEMA
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return the byte range of each indexed record, with the `list_members` columns plus `url` and `mime`.

    A WARC file that is unindexed, or deflated and therefore not seekable, becomes a single range with a null URL.
    """

    def iter_range_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            with _open_package(row["path"]) as file:
                yield from (
                    row | byte_range for byte_range in _iter_record_ranges(file)
                )

    return _flat_map_rows(
        _repartition_for_reads(packages.select("path"), "path"),
        iter_range_rows,
        _RANGE_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read all records in the index's ranges, returning `path`, `offset` and the `RECORD_SCHEMA` columns.

    Payloads are verified against their digests, and a corrupt package fails the job with its path in the message.
    A revisit has a null `payload` but the original payload's size and digest. An empty index returns no rows.
    """

    def iter_record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, ranges in groupby(iter_rows(batches), itemgetter("path")):
            with _open_package(path) as file:
                for row in ranges:
                    records = parse_records(
                        iter_content(file, Member(*itemgetter(*Member._fields)(row)))
                    )
                    yield from (
                        record | {"path": path, "offset": row["offset"]}
                        for record in records
                    )

    splits = _repartition_for_reads(
        index.select(*_MEMBER_SCHEMA.names), "path", floor(col("offset") / SPLIT_BYTES)
    )
    return _flat_map_rows(
        splits.sortWithinPartitions("path", "offset"),
        iter_record_rows,
        _LOCATED_RECORD_SCHEMA,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from every package in a folder."""
    return read_records(read_index(list_packages(spark, folder)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a record with the same digest, if `records` contains one."""
    records = pin(records)
    revisit_digests = (
        records.where("record_type = 'revisit'").select("payload_digest").distinct()
    )
    matched_df = lookup(
        records.where("payload IS NOT NULL"),
        revisit_digests,
        ["payload_digest"],
        "left_semi",
    )
    originals = pin(
        matched_df.groupBy("payload_digest").agg(first("payload").alias("original"))
    )
    resolved_df = lookup(records, originals, ["payload_digest"]).withColumn(
        "payload", coalesce("payload", "original")
    )
    return resolved_df.select(*records.columns)


def _repartition_for_reads(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small partitions that trigger large reads."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            func(batches), lambda row: 1000 + len(row.get("payload") or b""), 4 * 2**20
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _iter_record_ranges(file: _BufferedFile) -> Iterator[dict]:
    members = list(iter_members(file))
    warcs = {
        member.name.removeprefix("archive/"): member
        for member in members
        if _WARC_PATTERN.search(member.name)
    }
    unindexed = dict(warcs)
    for index in (member for member in members if _INDEX_PATTERN.search(member.name)):
        for entry in parse_index_entries(iter_content(file, index)):
            warc = warcs[entry["filename"]]
            offset = int(entry["offset"])
            size = int(entry["length"])
            if warc.method == STORED:
                if not 0 <= offset <= warc.size - size:
                    raise ValueError(f"the index points outside {warc.name}")
                unindexed.pop(entry["filename"], None)
                byte_range = warc._replace(offset=warc.offset + offset, size=size)
                yield byte_range._asdict() | {
                    "url": entry.get("url"),
                    "mime": entry.get("mime"),
                }
    yield from (member._asdict() for member in unindexed.values())


class _BufferedFile:
    """A file wrapper that caches the most recently fetched byte range."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._start, self._held = file, 0, b""
        self.size = file.size

    def read_at(self, size: int, offset: int) -> bytes:
        if not self._start <= offset <= self._start + len(self._held) - size:
            self._start, self._held = offset, self._file.read_at(
                max(size, WINDOW_BYTES), offset
            )
        return self._held[offset - self._start : offset - self._start + size]


@contextmanager
def _open_package(uri: str) -> Iterator[_BufferedFile]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        try:
            yield _BufferedFile(file)
        except (ValueError, LookupError, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error
