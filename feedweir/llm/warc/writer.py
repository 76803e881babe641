"""Write pages as packaged web archives with deduplicated payloads."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, sha2

from feedweir.llm.batches import iter_rows, map_batches
from feedweir.llm.warc.records import format_index_line, build_page_record
from feedweir.operators.joins import lookup
from feedweir.sources.files import Folder
from feedweir.sources.scratch import pin

MANIFEST = "manifest"
PACKAGE_BYTES = 2**30

# Cap the records per package, because a task keeps the current package's index in memory.
PACKAGE_RECORDS = 200_000

_WARC_NAME = "data.warc.gz"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    package_bytes: int = PACKAGE_BYTES,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the `path` and `records` of each package.

    Among pages with the same payload, the one with the largest ID is a response and the others are revisits of it.
    Rows that tie for that ID are all responses, and null IDs sort lowest. A null `html` becomes an empty payload,
    and a page without a URL gets a URN based on its ID. `captured_at` is in UTC. Other columns are ignored.
    Payloads below `min_revisit_bytes` are always written in full, since a revisit's headers may take more space.

    Each task attempt writes its own files. The returned DataFrame is also stored as `manifest` in the folder and
    lists only files from attempts that Spark committed, so executor loss neither duplicates nor drops records.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    # SHA-1 identifies payloads in the archive, but is not collision-resistant enough for deduplication.
    df = df.withColumn("content", sha2("payload", 256))
    dedup_candidates = df.filter(length("payload") >= min_revisit_bytes)
    payload_groups = dedup_candidates.groupBy("content").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    pages_with_refs = lookup(
        df, pin(payload_groups.filter("pages > 1").drop("pages")), ["content"]
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "if(page_id <=> original, NULL, original) AS refers_to",
    )
    target = Folder(spark, folder)
    write_partition = partial(
        _write_packages, target.arrow_uri, captured_at, package_bytes
    )
    packages = map_batches(
        pages_with_refs, write_partition, "path string, records long"
    )
    packages.write.parquet(f"{target.path}/{MANIFEST}")
    return spark.read.schema(packages.schema).parquet(f"{target.path}/{MANIFEST}")


def _write_packages(
    uri: str,
    captured_at: datetime,
    package_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    records = (build_page_record(page, captured_at) for page in iter_rows(batches))
    for first_record in records:
        name = f"{uuid.uuid4().hex}.wacz"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{name}", buffer_size=2**20
        ) as output:
            count = _write_package(
                output, chain([first_record], records), captured_at, package_bytes
            )
        yield pa.record_batch({"path": [f"{uri}/{name}"], "records": [count]})


def _write_package(
    output: pa.NativeFile,
    records: Iterator[tuple[bytes, dict]],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write records until the package is full. The WARC file is stored without ZIP compression to allow range reads."""
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with zipfile.ZipFile(output, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for record, fields in records:
                location = {
                    "offset": size,
                    "length": len(record),
                    "filename": _WARC_NAME,
                }
                index_lines.append(format_index_line(fields | location, captured_at))
                size += warc.write(record)
                digest.update(record)
                if size >= package_bytes or len(index_lines) >= PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, 1)
        members = (f"archive/{_WARC_NAME}", digest, size), (
            "indexes/index.cdxj",
            hashlib.sha256(index),
            len(index),
        )
        resources = [
            {"path": path, "hash": f"sha256:{hasher.hexdigest()}", "bytes": n}
            for path, hasher, n in members
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)
