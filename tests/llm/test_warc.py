"""WACZ packages written by this library or by third parties are read back correctly. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from feedweir.llm import queries
from feedweir.llm.warc import package, reader
from feedweir.llm.warc.records import parse_records
from feedweir.llm.warc.writer import write_archives
from tests.llm.corpus import (
    create_df,
    read_input_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 3, 30, 12)


def record(record_type: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\nwarc-type:\r\n {record_type}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip_with_one_response_per_payload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(reader, "SPLIT_BYTES", 500)
    long_html = random_text(Random(1), 400_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.example/x y\r\nEvil: 1", warc_like_html),
        (4, None, warc_like_html),
        (None, "", warc_like_html),
        (-2, "u", long_html),
    ]
    pages += [(5, "u", None), (6, "u", ""), (6, "u", ""), (None, "u", "alone")]
    output_dir = str(tmp_path / "with space")
    packages_df = write_archives(
        with_clashing_columns(create_df(spark, pages, PAGES_SCHEMA)),
        output_dir,
        NOON,
        package_bytes=700,
    )
    assert sum(row.records for row in packages_df.collect()) == len(pages)
    for path in Path(output_dir).glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    # Simulate a partial file left behind by a lost executor.
    Path(output_dir, "attempt.wacz").write_bytes(path.read_bytes()[:50])

    records_df = reader.resolve_revisits(reader.read_archives(spark, output_dir))
    expected_metadata = [
        ("revisit", 4),
        ("response", None),
        ("revisit", 4),
        ("response", None),
        ("revisit", 6),
    ]
    expected_metadata += [("response", None)] * 3
    assert_same_rows(
        records_df.selectExpr(
            "page_id",
            "CAST(payload AS string)",
            "payload_bytes",
            "record_type",
            "refers_to",
        ),
        [
            (page[0], page[2] or "", len((page[2] or "").encode()), *metadata)
            for page, metadata in zip(pages, expected_metadata, strict=True)
        ],
    )
    filtered_index_df = reader.read_index(packages_df).filter(
        "url LIKE 'http://a.example/%'"
    )
    assert collect_rows(reader.read_records(filtered_index_df).select("url")) == [
        ("http://a.example/x%20y%0D%0AEvil:%201",)
    ]


def test_revisit_records_require_minimum_payload_size(spark, tmp_path):
    pages = [
        (n, None, html) for n, html in enumerate(["abc", "abc", "abé", "abé", None, ""])
    ]
    packages_df = write_archives(
        create_df(spark, pages, PAGES_SCHEMA), str(tmp_path), NOON, min_revisit_bytes=4
    )
    records_df = reader.read_records(reader.read_index(packages_df)).select(
        "page_id", "record_type", "refers_to"
    )
    assert_same_rows(
        records_df,
        [(2, "revisit", 3), *((n, "response", None) for n in (0, 1, 3, 4, 5))],
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(
        create_df(spark, [], PAGES_SCHEMA), str(tmp_path), NOON
    ).isEmpty()
    assert collect_rows(reader.read_archives(spark, str(tmp_path))) == []


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_package_with_indexed_plain_and_deflated_members(
    spark, tmp_path, monkeypatch, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    gzipped = [gzip.compress(record("resource", block)) for block in (b"one", b"two")]
    byte_ranges = [(0, len(gzipped[0])), (len(gzipped[0]), len(gzipped[1]))]
    index_lines = [
        f"a)/ 2024 {json.dumps({'filename': 'é.warc.gz', 'offset': str(offset), 'length': length})}"
        for offset, length in byte_ranges
    ]
    with zipfile.ZipFile(tmp_path / "a b.wacz", "w") as archive:
        archive.comment = b"PK\x05\x06 is how an end record starts, but this is none"
        archive.writestr("archive/é.warc.gz", b"".join(gzipped))
        archive.writestr(
            "archive/plain.warc", record("warcinfo", b"") + record("resource", b"three")
        )
        archive.writestr(
            "archive/small.warc",
            record("resource", b"four" * 10**6),
            zipfile.ZIP_DEFLATED,
        )
        archive.writestr(
            "indexes/index.cdx.gz", gzip.compress("\n".join(index_lines).encode())
        )
        sizes = [
            (member.filename, member.compress_size) for member in archive.infolist()
        ]
    assert (b"PK\x06\x06" in (tmp_path / "a b.wacz").read_bytes()) == zip64

    assert_same_rows(
        reader.list_members(reader.list_packages(spark, str(tmp_path))).select(
            "name", "size"
        ),
        sizes,
    )
    records_df = reader.read_archives(spark, str(tmp_path)).selectExpr(
        "record_type", "CAST(payload AS string)"
    )
    assert_same_rows(
        records_df,
        [
            ("warcinfo", ""),
            *(
                ("resource", payload)
                for payload in ("one", "two", "three", "four" * 10**6)
            ),
        ],
    )


def test_corrupt_input_raises_error(spark, tmp_path):
    # These inputs are intentionally corrupted.
    valid_record = record("resource", b"payload")
    wrong_digest = valid_record.replace(
        b"Content", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent"
    )
    for corrupt_record in (
        valid_record[:20],
        valid_record[:-6],
        b"junk" + valid_record,
        wrong_digest,
    ):
        with pytest.raises(ValueError):
            list(parse_records(iter([corrupt_record])))
    truncated = gzip.compress(valid_record)[:-9]
    with pytest.raises(ValueError, match="cut off"):
        list(
            package.iter_content(
                pa.BufferReader(truncated),
                package.Member("a.warc.gz", package.STORED, 0, len(truncated)),
            )
        )
    (tmp_path / "cut.wacz").write_bytes(b"PK\x03\x04 and no more")
    with pytest.raises(PythonException, match="cut.wacz is damaged"):
        reader.read_archives(spark, str(tmp_path)).collect()


def test_query_round_trips_every_page(spark, data_dir):
    pages = [
        (row["page_id"], (row["html"] or "").encode())
        for row in read_input_rows(data_dir, "pages")
    ]
    response_ids = {payload: page_id for page_id, payload in sorted(pages)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in pages
    ]
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)
