"""Write web pages as Zstandard-compressed web archives (WARC) with deduplicated payloads."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.corpus import sanitize_text
from shelflake.llm.shared_files import publishing, require_empty_folder
from shelflake.llm.workers import map_partitions
from shelflake.llm.zstd_frames import FrameWriter
from shelflake.operators.hot_keys import find_hot_keys
from shelflake.operators.joins import Salt, salted_left_join
from shelflake.session import materialize, configure_session

# Extension headers: the record's page id, and the id of the page that a revisit refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to the new folder `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id
    gets a response record, and the others get revisit records. Each task writes one archive, and
    `_SUCCESS` is written last. Returns each `archive` with its `records` and `bytes` counts.
    `captured_at` is in UTC.

    A null `html` is treated as empty, and a null or empty `url` becomes `about:blank`. Null ids sort
    last. Duplicate rows each get a record of the same type. Other columns are ignored, and empty
    input produces a folder with no archives.
    """
    folder = require_empty_folder(configure_session(pages_df.sparkSession), path)
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        record_batches = (batch["record"].to_pylist() for batch in batches)
        if first_batch := next(record_batches, None):
            archive_uri = f"{uri}/part-{TaskContext.get().partitionId():06d}.warc.zst"
            count = 0
            with publishing(archive_uri) as stream:
                writer = FrameWriter(stream, first_batch, level)
                for record in chain(first_batch, chain.from_iterable(record_batches)):
                    writer.write(record)
                    count += 1
                size = stream.tell()
            yield pa.table(
                {"archive": [archive_uri], "records": [count], "bytes": [size]}
            )

    records_df = _with_originals(_build_captures(pages_df), min_revisit_bytes).select(
        _build_record(captured_at)
    )
    stats_df = map_partitions(
        records_df, write_partition, "archive string, records long, bytes long"
    )
    archives_df = materialize(stats_df, "archives")
    folder.publish_text("_SUCCESS", "")
    return archives_df


def _build_captures(pages_df: DataFrame) -> DataFrame:
    url = F.coalesce(F.nullif(sanitize_text("url"), F.lit("")), F.lit("about:blank"))
    payload = sanitize_text("html").cast("binary")
    return pages_df.select(
        F.col("page_id").cast("long"),
        # Escape whitespace in the URL to prevent header injection.
        F.regexp_replace(url, r"(?U)[\s\p{Cntrl}]", "%20").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )


def _with_originals(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column: the capture that a revisit refers to, or null for other captures.

    Only digests are aggregated. Payloads are shuffled only if the originals are too many to broadcast.
    """
    candidates_df = captures_df.where(F.length("payload") >= min_revisit_bytes)
    digests_df = materialize(candidates_df.drop("payload"), "digests")
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("has_no_id"), "page_id", "url")
    )
    digest_counts_df = digests_df.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("pages")
    )
    originals_df = materialize(
        digest_counts_df.where("pages > 1").drop("pages"), "originals"
    )
    salt = Salt("digest", find_hot_keys("digest", digests_df), ["page_id"])
    is_duplicate = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    joined_df = salted_left_join(captures_df, originals_df, salt)
    return joined_df.withColumn("original", F.when(is_duplicate, F.col("original")))


def _build_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    date = F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_headers = F.concat(
        F.lit(_HTTP_HEAD), F.length("payload").cast("string"), F.lit(_BLANK_LINE)
    )
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url", date),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url", date)
        ),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID: F.col("page_id"),
        REFERS_TO_PAGE_ID: F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length(stored_payload),
    }
    raw_headers = F.concat(_format_headers(headers), http_headers).cast("binary")
    return F.concat(raw_headers, stored_payload, F.lit(_BLANK_LINE.encode())).alias(
        "record"
    )


def _format_headers(headers: Mapping[str, Column]) -> Column:
    """Format the WARC version line and headers, omitting headers with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_BLANK_LINE))


def _record_id(page_id_col: str, url_col: str, date: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its original and retries write identical bytes."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), url_col, date, "digest")
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
