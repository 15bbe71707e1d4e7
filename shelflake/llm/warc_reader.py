"""Read and validate Zstandard-compressed web archives (WARC, ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.shared_files import open_shared
from shelflake.llm.workers import map_partitions
from shelflake.llm.zstd_frames import (
    CorruptArchiveError,
    Frame,
    FileSplit,
    find_splits,
    read_frames,
)

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)
_SPLIT_SCHEMA = pa.schema(
    {"path": pa.string(), **dict.fromkeys(FileSplit._fields, pa.int64())}
)
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_BATCH_BYTES = 4 << 20


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    largest_record: int = 256 << 20,
    split_bytes: int = 128 << 20,
) -> DataFrame:
    """Read the `*.warc.zst` files at `path` into a DataFrame with one row per record.

    Files are streamed. A file larger than twice `split_bytes` is split across several tasks, which
    doesn't affect the result.

    `headers` has lowercase keys. `payload` is the record's block with any HTTP headers removed.
    `payload_bytes` and `payload_digest` describe the full payload, so for a revisit record they are
    those of the referenced record, if the revisit declares them.

    Validates the frame checksum, version, required headers, date, block length, record terminator and
    digests. An invalid record raises an error, or with `strict=False` produces a row with only
    `archive`, `offset` and `fault` set. A record larger than `largest_record` bytes is invalid.
    An empty file or folder produces no rows.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            archive_uri = split.pop("path")
            with _open_archive(archive_uri) as stream:
                for frames in _batch_frames(
                    read_frames(stream, largest_record, FileSplit(**split))
                ):
                    rows = [
                        _frame_to_row(archive_uri, frame, strict) for frame in frames
                    ]
                    yield pa.Table.from_pylist(rows, _RECORD_SCHEMA)

    return map_partitions(
        _plan_splits(files_df, largest_record, split_bytes),
        read,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _plan_splits(
    files_df: DataFrame, largest_record: int, split_bytes: int
) -> DataFrame:
    """Return one row per small file and per split of a large file, with about one partition per split."""
    is_large = F.col("length") > 2 * split_bytes
    small_df = files_df.where(~is_large).selectExpr("path", "0L AS start")
    if not (large_bytes := files_df.where(is_large).agg(F.sum("length")).first()[0]):
        return small_df

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for archive_uri in (
            uri for batch in batches for uri in batch["path"].to_pylist()
        ):
            with _open_archive(archive_uri) as stream:
                splits = find_splits(stream, largest_record, split_bytes)
                yield pa.Table.from_pylist(
                    [{"path": archive_uri, **s._asdict()} for s in splits],
                    _SPLIT_SCHEMA,
                )

    splits_df = map_partitions(
        files_df.where(is_large).select("path"),
        split_files,
        from_arrow_schema(_SPLIT_SCHEMA),
    )
    return splits_df.repartition(math.ceil(large_bytes / split_bytes)).unionByName(
        small_df, allowMissingColumns=True
    )


def _open_archive(archive_uri: str) -> io.BufferedReader:
    return io.BufferedReader(open_shared(archive_uri), 1 << 20)


def _batch_frames(frames: Iterable[Frame]) -> Iterator[list[Frame]]:
    batch, batch_bytes = [], 0
    for frame in frames:
        batch.append(frame)
        batch_bytes += len(frame.fault or frame.content)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _frame_to_row(archive_uri: str, frame: Frame, strict: bool) -> dict[str, Any]:
    location = {"archive": archive_uri, "offset": frame.offset}
    try:
        if frame.fault:
            raise CorruptArchiveError(frame.fault)
        return location | _parse_record(frame.content)
    except CorruptArchiveError as error:
        if strict:
            raise CorruptArchiveError(
                f"{archive_uri}, byte {frame.offset}: {error}"
            ) from None
        return location | {"fault": str(error)}


def _parse_record(record: bytes) -> dict[str, Any]:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise CorruptArchiveError(
            f"the record doesn't end after its Content-Length of {length}"
        )
    payload = block = body[:length]
    http_headers = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] == "revisit":
        declared_length = _fields(http_headers).get("content-length", "")
        payload_bytes = (
            int(declared_length)
            if _CONTENT_LENGTH_PATTERN.fullmatch(declared_length)
            else None
        )
    else:
        payload_bytes = len(payload)
        if not {"warc-truncated", "warc-segment-number"} & headers.keys():
            _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": payload_bytes,
        "payload_digest": headers.get("warc-payload-digest"),
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = raw_headers.split(b"\r\n")
    if version not in _VERSIONS:
        raise CorruptArchiveError("the record doesn't start with a known WARC version")
    if not all(b":" in line or line.startswith((b" ", b"\t")) for line in lines):
        raise CorruptArchiveError("a header line has no colon")
    headers = _fields(raw_headers)
    for name in _REQUIRED_HEADERS + _REQUIRED_BY_TYPE.get(headers.get("warc-type"), ()):
        if not headers.get(name):
            raise CorruptArchiveError(f"the header {name} is missing")
    if not _CONTENT_LENGTH_PATTERN.fullmatch(headers["content-length"]):
        raise CorruptArchiveError("Content-Length isn't a number")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise CorruptArchiveError("WARC-Date isn't a date") from None
    return headers


def _fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, keeping the last value of a duplicate field."""
    _, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    parts = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in parts}


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    """Verify `content` against a hex or base32 digest header. Unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise CorruptArchiveError(f"{header_name} doesn't match the content")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
