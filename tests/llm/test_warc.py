"""Tests for writing WARC archives and reading valid and corrupt ones. All records are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from datetime import datetime

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelflake.llm.queries import archived_pages
from shelflake.llm.sql import ARCHIVED_PAGES_SQL
from shelflake.llm.warc_reader import read_archives
from shelflake.llm.warc_writer import write_archives
from shelflake.llm.zstd_frames import FrameWriter, find_splits, read_frames
from tests.llm.made_up import PAGES_SCHEMA, make_dataframe, generate_prose, write_tables
from tests.support.compare import assert_matches_sql

CAPTURED_AT = datetime(2026, 5, 4, 3, 2, 1)


def make_edge_case_pages() -> list[tuple]:
    bodies = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n\x00" * 9,
    ]
    bodies += (
        [generate_prose(1, 100_000)]
        + [generate_prose(2)] * 40
        + [generate_prose(seed) for seed in range(3, 60)]
    )
    urls = [None, "", "http://a.example/ü b\r\nWARC-Type: forged", "https://b.example/"]
    return [(200 - i, urls[i % 4], body) for i, body in enumerate(bodies)]


def record(
    block: bytes = b"hello", version: str = "WARC/1.0", **header_overrides: str | None
) -> bytes:
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2026-01-01T00:00:00Z",
        "WARC_Target_URI": "http://a.example/",
        "WARC_Block_Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content_Length": str(len(block)),
    } | header_overrides
    lines = [
        version,
        *(
            f"{name.replace('_', '-')}: {value}"
            for name, value in headers.items()
            if value
        ),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(language: str) -> bytes:
    """Build a 100-record archive with its own dictionary. Every tenth payload is a nested Zstandard frame."""
    blocks = [generate_prose(seed, language=language).encode() for seed in range(100)]
    records = [
        record(block if i % 10 else zstandard.compress(block))
        for i, block in enumerate(blocks)
    ]
    stream = io.BytesIO()
    writer = FrameWriter(stream, records, 3)
    for record_bytes in records:
        writer.write(record_bytes)
    return stream.getvalue()


def test_query_matches_reference_sql(
    spark, as_if_large, small_corpus, tmp_path_factory
):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), pages=make_edge_case_pages()
    )
    for session, corpus_dir in ((spark, small_corpus), (as_if_large, edge_case_dir)):
        assert_matches_sql(
            archived_pages(session, corpus_dir).toArrow(),
            ARCHIVED_PAGES_SQL,
            corpus_dir,
        )


def test_payloads_round_trip_through_archives(spark, tmp_path):
    pages, archive_dir = make_edge_case_pages(), tmp_path / "with space"
    pages += [pages[10], pages[-1], (None, None, generate_prose(2))]
    write_stats = write_archives(
        make_dataframe(spark, pages, PAGES_SCHEMA), str(archive_dir), CAPTURED_AT
    ).collect()
    assert sum(row.records for row in write_stats) == len(pages)
    assert sorted(row.bytes for row in write_stats) == sorted(
        path.stat().st_size for path in archive_dir.glob("*.zst")
    )

    rows = read_archives(spark, str(archive_dir)).collect()
    payloads_by_id = {
        row.record_id: row.payload for row in rows if row.record_type == "response"
    }
    actual = [
        (
            row.headers.get("page-id"),
            payloads_by_id[row.headers.get("warc-refers-to", row.record_id)],
        )
        for row in rows
    ]
    expected = [
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in pages
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {row.payload for row in rows if row.record_type == "revisit"} == {b""}
    with pytest.raises(FileExistsError):
        write_archives(
            make_dataframe(spark, pages, PAGES_SCHEMA), str(archive_dir), CAPTURED_AT
        )


def test_record_decompresses_independently_with_leading_dictionary(spark, tmp_path):
    pages = [
        (page_id, "http://a.example/", generate_prose(page_id))
        for page_id in range(100)
    ]
    write_archives(
        make_dataframe(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        CAPTURED_AT,
    )
    content = next(tmp_path.glob("*.warc.zst")).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    row = read_archives(spark, str(tmp_path)).collect()[57]
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
        content[row.offset :]
    )
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
        generate_prose(57).encode() + b"\r\n\r\n"
    )


def test_reports_each_corruption_type_and_continues_unless_strict(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    corrupt_frames = {
        "known WARC version": compress(record(version="HTTP/1.1")),
        "warc-date is missing": compress(record(WARC_Date=None)),
        "warc-profile is missing": compress(record(WARC_Type="revisit")),
        "isn't a date": compress(record(WARC_Date="yesterday")),
        "no colon": compress(record(WARC_Type="resource\r\nstray")),
        "isn't a number": compress(record(Content_Length="-5")),
        "Content-Length of 4": compress(record(Content_Length="4")),
        "Content-Length of 5": compress(record() * 2),
        "digest doesn't match": compress(record(WARC_Payload_Digest="sha256:00")),
        "checksum": compress(record())[:-4] + bytes(4),
        "more than 1000 bytes": compress(record(bytes(2000))),
    }
    valid_frame = compress(record(Note="folded\r\n\tline"))
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(corrupt_frames.values()) + valid_frame + valid_frame[:-9]
    )

    *corrupt, valid, truncated = read_archives(
        spark, str(tmp_path), strict=False, largest_record=1000
    ).collect()
    assert all(
        expected in row.fault
        for expected, row in zip(corrupt_frames, corrupt, strict=True)
    )
    assert (valid.fault, valid.payload, valid.headers["note"]) == (
        None,
        b"hello",
        "folded line",
    )
    assert truncated.fault == "the file ends inside a frame"
    with pytest.raises(PythonException, match="a.warc.zst, byte 0"):
        read_archives(spark, str(tmp_path)).collect()


def test_reads_frames_from_other_writers():
    dictionary = zstandard.train_dictionary(
        2000, [record(generate_prose(seed).encode()) for seed in range(100)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    contents = [record(), record(bytes(400_000))]
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    frames = extension_frame.join(map(compressor.compress, contents))
    assert [
        frame.content
        for frame in read_frames(io.BytesIO(dictionary_frame + frames), 1 << 20)
    ] == contents
    assert all(
        frame.fault for frame in read_frames(io.BytesIO(frames + b"junk"), 1 << 20)
    )


@pytest.mark.parametrize("size", [1, 5000, 10**9])
@pytest.mark.parametrize(
    "between",
    [b"", b"junk", struct.pack("<II", 0x184D2A5D, 4) + zstandard.FRAME_HEADER],
)
def test_split_reads_match_full_read_across_dictionaries_and_corruption(size, between):
    content = archive("en") + between + archive("de")
    max_bytes = 1 << 20
    all_frames = list(read_frames(io.BytesIO(content), max_bytes))
    assert [frame.fault is None for frame in all_frames] == [True] * 100 + (
        [False] if between else [True] * 100
    )
    splits = find_splits(io.BytesIO(content), max_bytes, size)
    assert [
        frame
        for split in splits
        for frame in read_frames(io.BytesIO(content), max_bytes, split)
    ] == all_frames


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.warc.zst").write_bytes(archive("en") + archive("de"))
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(record()))
    (tmp_path / "empty.warc.zst").touch()
    split_df = read_archives(spark, str(tmp_path), split_bytes=10_000)
    rows = split_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 201 and len({row.task for row in rows}) > 5
    assert sorted(row[:-1] for row in rows) == sorted(
        read_archives(spark, str(tmp_path)).collect()
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert archived_pages(spark, write_tables(tmp_path)).collect() == []
