"""Landing zone I/O: one complete payload per file, at `<context>/<window>/<feed>.txt`.

Files are listed, read and written on the executors. Spark's built-in file sources would list them all in
one process and skip empty files, which must be reported as malformed payloads.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    try_element_at,
    when,
)

from feedweir.functions.binding import complex_lit
from feedweir.operators.joins import get_latest_per_key
from feedweir.registry import Registry
from feedweir.sources.files import Folder
from feedweir.sources.scratch import pin

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUFFIX = ".txt"
_FOLDER_COLUMNS = ["execution_context", "execution_window"]

# Characters that are percent-encoded because they allow path traversal or are invalid in file names.
_UNSAFE_PATH_CHARS = re.compile(r"[/\\%:\x00-\x1f]|\A\.")
_EMPTY_SEGMENT_PLACEHOLDER = "%"
_MAX_FILES_IN_MEMORY = 64


def _encode_path_segment(text: str) -> str:
    return (
        _UNSAFE_PATH_CHARS.sub(
            lambda match: quote(match[0], safe="").replace(".", "%2E"), text
        )
        or _EMPTY_SEGMENT_PLACEHOLDER
    )


def _decode_path_segment(name: str) -> str:
    return "" if name == _EMPTY_SEGMENT_PLACEHOLDER else unquote(name)


def land_payloads(deliveries_df: DataFrame, root: str) -> int:
    """Write the latest non-null delivery body for each path as a UTF-8 file and return the file count.

    Writes are idempotent, so tasks can safely be retried after an executor failure.
    """
    payloads_df = deliveries_df.filter("body IS NOT NULL").select(
        *_FOLDER_COLUMNS, "feed_name", "received_at", "delivery_id", "body"
    )
    key_cols = [*_FOLDER_COLUMNS, "feed_name"]
    latest_df = get_latest_per_key(
        payloads_df, key_cols, "received_at", "delivery_id"
    ).select(*key_cols, "body")
    uri = Folder(deliveries_df.sparkSession, root).arrow_uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                folder = "/".join(
                    [
                        base_path,
                        *(
                            _encode_path_segment(row[column])
                            for column in _FOLDER_COLUMNS
                        ),
                    ]
                )
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(
                    f"{folder}/{_encode_path_segment(row['feed_name'] + SUFFIX)}"
                ) as stream:
                    stream.write(row["body"].encode())
            yield pa.record_batch({"files": [batch.num_rows]})

    return (
        latest_df.mapInArrow(write_files, "files bigint")
        .selectExpr("coalesce(sum(files), 0)")
        .first()[0]
    )


def _list_children(
    folders_df: DataFrame, root: str, file_type: fs.FileType
) -> DataFrame:
    """List `file_type` entries in each `path` (segments relative to `root`). Returns `path`, decoded `names` and `size`."""
    listing_schema = pa.schema(
        {
            "path": pa.list_(pa.string()),
            "names": pa.list_(pa.string()),
            "size": pa.int64(),
        }
    )
    uri = Folder(folders_df.sparkSession, root).arrow_uri

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            entries = [
                ([*path, entry.base_name], entry.size)
                for path in batch["path"].to_pylist()
                for entry in filesystem.get_file_info(
                    fs.FileSelector("/".join([base_path, *path]), allow_not_found=True)
                )
                if entry.type == file_type
            ]
            rows = [
                {
                    "path": path,
                    "names": list(map(_decode_path_segment, path)),
                    "size": size,
                }
                for path, size in entries
            ]
            yield pa.RecordBatch.from_pylist(rows, listing_schema)

    return folders_df.select("path").mapInArrow(
        list_entries, "path array<string>, names array<string>, size bigint"
    )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    num_partitions = spark.sparkContext.defaultParallelism
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "CAST(array() AS array<string>) AS path"
    )
    contexts_df = _list_children(root_df, root, fs.FileType.Directory).repartition(
        num_partitions
    )
    windows_df = _list_children(contexts_df, root, fs.FileType.Directory).repartition(
        num_partitions
    )
    return _list_children(windows_df, root, fs.FileType.File).selectExpr(
        "names[0] AS execution_context",
        "names[1] AS execution_window",
        "struct(names[2] AS file_name, size AS file_bytes, array_join(path, '/') AS path) AS file",
    )


def read_file_bodies(files_df: DataFrame, root: str) -> DataFrame:
    """Replace `path` with a `body` column holding the file's text, or null if `path` is null or the file is not UTF-8."""
    uri = Folder(files_df.sparkSession, root).arrow_uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(f"{base_path}/{path}") as stream:
                return stream.read()

        for batch in batches:
            paths = batch["path"].to_pylist()
            split_indices = [index for index, path in enumerate(paths) if path][
                _MAX_FILES_IN_MEMORY::_MAX_FILES_IN_MEMORY
            ]
            for start, end in zip(
                [0, *split_indices], [*split_indices, len(paths)], strict=True
            ):
                contents = pa.array(
                    [read_bytes(path) if path else None for path in paths[start:end]],
                    pa.binary(),
                )
                yield batch.slice(start, end - start).append_column("content", contents)

    content_df = files_df.mapInArrow(
        read_files, files_df.withColumn("content", lit(None).cast("binary")).schema
    )
    return content_df.withColumn(
        "body", expr("try_validate_utf8(CAST(content AS string))")
    ).drop("path", "content")


def find_feed_files(spark: SparkSession, root: str, registry: Registry) -> DataFrame:
    """Look up each registered feed's file in every landing directory that contains at least one file.

    Matches the exact feed name first, then its lowercase form. Returns the directory columns, `feed_name`,
    `http_status` (200 if found, otherwise 404), `file_name`, `file_bytes` and `path` relative to `root`.
    """
    feed_names = [spec.feed_name for spec in registry.feeds]
    indices_by_file = defaultdict(list)
    for index, feed in enumerate(feed_names):
        for name in {feed, feed.lower()}:
            indices_by_file[name + SUFFIX].append(index)
    file_name = col("file.file_name")
    # Collect only files with expected names, which bounds each directory's array at twice the number of feeds.
    matched_files = collect_list(when(file_name.isin(*indices_by_file), col("file")))
    landed_indices = flatten(
        collect_list(
            try_element_at(
                complex_lit(indices_by_file, "map<string,array<int>>"), file_name
            )
        )
    )
    folders_df = (
        _list_files(spark, root)
        .groupBy(*_FOLDER_COLUMNS)
        .agg(matched_files.alias("files"), landed_indices.alias("landed"))
    )
    # Checkpoint the listing so that found and missing feeds come from one snapshot, even if more files arrive.
    folders_df = pin(folders_df.repartition(spark.sparkContext.defaultParallelism))

    def explode_feeds(indices: Column) -> DataFrame:
        feed_name = get(complex_lit(feed_names, "array<string>"), col("place"))
        return folders_df.withColumn("place", explode(indices)).withColumn(
            "feed_name", feed_name
        )

    lookup_sql = (
        "get(filter(files, file -> file.file_name = concat({}, '" + SUFFIX + "')), 0)"
    )
    found_df = (
        explode_feeds(array_distinct("landed"))
        .withColumn(
            "file",
            expr(
                f"coalesce({lookup_sql.format('feed_name')}, {lookup_sql.format('lower(feed_name)')})"
            ),
        )
        .selectExpr(*_FOLDER_COLUMNS, "feed_name", "200 AS http_status", "file.*")
    )
    missing_df = explode_feeds(
        array_except(complex_lit(list(range(len(feed_names))), "array<int>"), "landed")
    )
    return found_df.unionByName(
        missing_df.selectExpr(*_FOLDER_COLUMNS, "feed_name", "404 AS http_status"),
        allowMissingColumns=True,
    )
