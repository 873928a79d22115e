"""Write web pages to WARC archives, and read archives with their segmented records reassembled.

A large record is stored as a first segment plus continuation records, which may span multiple
files. The reader groups segments by origin ID, sorts them by segment number, validates the total
length, and then decodes the chunked transfer encoding. Only segmented records are shuffled.
"""

import base64
import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    length,
    lit,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tallyhouse.llm import warc_format
from tallyhouse.llm.batches import MAX_BATCH_BYTES, Columns, map_batches, map_partitions
from tallyhouse.llm.corpus import materialize_and_join
from tallyhouse.llm.shared_files import require_empty_dir, open_file, write_part
from tallyhouse.operators.frames import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
# Maps each record metadata column to its WARC header field.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
}
SEGMENT_HEADERS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
HEADER_SCHEMA = ", ".join(f"{name} string" for name in HEADERS)
RECORD_SCHEMA = f"{HEADER_SCHEMA}, n_segments int, fault string, payload binary"


@dataclass(frozen=True)
class WarcLayout:
    """Size thresholds in bytes for compressed files, segment blocks, HTTP chunks and revisits."""

    file_bytes: int = 64 << 20
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    least_revisit_bytes: int = 1_000


def write_warc(
    pages: DataFrame,
    output_path: str,
    captured_at: date,
    layout: WarcLayout = WarcLayout(),
) -> None:
    """Write each row's `page_id`, `url` and `html` as a WARC record in a new or empty directory.

    Identical payloads of at least `least_revisit_bytes` are deduplicated: the page with the largest
    `page_id` is written as a response and the rest as revisit records that refer to it. A page
    without an ID is never the target of a revisit. Rows with the same ID and payload count as one
    capture and share a record ID.

    Null HTML is written as an empty payload, a null URL as `about:blank`, and unsafe URL characters
    are percent-encoded. Empty input produces no WARC files. A `_SUCCESS` marker is written on
    completion. `captured_at` is in UTC.
    """
    output_dir = require_empty_dir(pages.sparkSession, output_path)
    path = output_dir.path
    timestamp = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("binary"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    originals = (
        captures.filter(length("payload") >= layout.least_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = chain.from_iterable(
            _serialize_page(row, timestamp, layout) for row in rows
        )
        members = (
            gzip.compress(record, compresslevel=4, mtime=0) for record in records
        )
        for index, part in enumerate(
            _batch_by_size(((m, len(m)) for m in members), layout.file_bytes)
        ):
            yield {"file": [write_part(path, index, ".warc.gz", b"".join(part))]}

    # Sort within partitions so that a retried task writes identical files.
    rows = materialize_and_join(captures, originals.drop("copies"), "digest", "left")
    sorted_rows = rows.sortWithinPartitions("page_id", "digest", "url")
    map_partitions(sorted_rows, write_partition, "file string").write.format(
        "noop"
    ).mode("append").save()
    output_dir.create_text("_SUCCESS", "")


def read_warc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into one row per logical record.

    The result has the `HEADERS` columns plus `n_segments`, `fault` and `payload`. The payload is
    null for revisits and for corrupt records. For the latter, `fault` is `missing segment`,
    `conflicting segments`, `wrong total length` or `broken transfer framing`. Identical segments
    are deduplicated. A malformed WARC file raises an error.
    """
    files = spark.read.format("binaryFile").load(
        str(source_dir), pathGlobFilter="*.warc{,.gz}"
    )
    columns = HEADERS | SEGMENT_HEADERS

    def scan(
        batches: Iterator[pa.RecordBatch], segmented: bool
    ) -> Iterator[list[dict]]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        rows = (
            ({name: headers.get(header) for name, header in columns.items()}, block)
            for headers, block in chain.from_iterable(map(_read_file_records, paths))
            if (SEGMENT_HEADERS["number"] in headers) == segmented
        )
        sized_rows = (
            (row | {"block": block}, len(block) + 1_000) for row, block in rows
        )
        return _batch_by_size(sized_rows, MAX_BATCH_BYTES)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in scan(batches, segmented=True):
            yield {name: [row[name] for row in rows] for name in rows[0]}

    paths = files.select("path")
    header_ddl = ", ".join(f"{name} string" for name in columns)
    unsegmented = map_partitions(
        paths, lambda batches: map(_decode_records, scan(batches, False)), RECORD_SCHEMA
    )
    reassembled = reassemble_segments(
        map_partitions(paths, read_segments, f"{header_ddl}, block binary")
    )
    records = unsegmented.unionByName(
        map_batches(
            reassembled, lambda b: _decode_records(b.to_pylist()), RECORD_SCHEMA
        )
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge segments into one row per record.

    Each row has the first segment's headers, `n_segments`, any `fault` and the full `block`.
    """
    segment_number = col("number").try_cast("int")
    part = struct(
        segment_number.alias("number"),
        col("total_length").try_cast("bigint").alias("total_length"),
        "block",
    )
    records = segments.groupBy(coalesce("origin", "record_id").alias("record_id")).agg(
        sort_array(collect_set(part)).alias("parts"),
        F.min(struct(segment_number, *HEADERS)).alias("first"),
    )
    parts = col("parts")
    segment_count = size("parts")
    block = concat_ws("", parts["block"].cast("array<string>")).cast("binary")
    total_length = element_at(parts, -1)["total_length"]
    fault = (
        when(
            size(array_distinct(parts["number"])) < segment_count,
            "conflicting segments",
        )
        .when(parts["number"] != sequence(lit(1), segment_count), "missing segment")
        .when(total_length.isNull(), "missing segment")
        .when(total_length != length(block), "wrong total length")
    )
    return records.select(
        "record_id",
        *(col("first")[name].alias(name) for name in HEADERS if name != "record_id"),
        segment_count.alias("n_segments"),
        fault.alias("fault"),
        block.alias("block"),
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index with one row per capture.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`. The
    size and hex SHA-1 describe the decoded payload. A revisit inherits them from the referenced
    response, whose `page_id` is `refers_to`. If that response is missing, all three are null.
    """
    captures = materialize(
        records.filter(col("record_type").isin("response", "revisit"))
        .select(
            "record_id",
            "page_id",
            "record_type",
            coalesce("refers_to_record", "record_id").alias("holder"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
        .distinct()
    )
    is_revisit = col("record_type") == "revisit"
    revisits = captures.filter(is_revisit).select("page_id", "record_type", "holder")
    responses = captures.filter(~is_revisit).drop("record_id")
    originals = responses.join(
        revisits.select("holder").distinct(), "holder", "left_semi"
    ).select(
        "holder", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    return (
        materialize_and_join(revisits, originals, "holder", "left")
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def _serialize_page(page: dict, timestamp: str, layout: WarcLayout) -> Iterator[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_format.record_id(page["page_id"], page["digest"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(page["url"] or NO_URL, safe=URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"] in (None, page["page_id"]):
        block = warc_format.build_http_response(page["payload"], layout.chunk_bytes)
    else:
        block = warc_format.HTTP_HEAD
        headers["WARC-Type"], headers["WARC-Profile"] = "revisit", REVISIT_PROFILE
        headers["WARC-Refers-To"] = warc_format.record_id(
            page["original"], page["digest"]
        )
    return warc_format.serialize_segmented_record(headers, block, layout.segment_bytes)


def _read_file_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    with io.BufferedReader(open_file(path), 1 << 20) as stream:
        try:
            yield from warc_format.read_records(stream)
        except (OSError, ValueError) as error:
            raise ValueError(f"{path}: {error}") from error


def _decode_records(rows: list[dict]) -> Columns:
    """Decode the `block` of each logical record and return the `RECORD_SCHEMA` columns."""
    payloads, faults = [], []
    for row in rows:
        payload, fault = row["block"], row.get("fault")
        if fault or row["record_type"] == "revisit":
            payload = None
        elif (row["content_type"] or "").lower().startswith("application/http"):
            payload = warc_format.extract_http_payload(payload)
            fault = "broken transfer framing" if payload is None else None
        payloads.append(payload)
        faults.append(fault)
    header_columns = {name: [row[name] for row in rows] for name in HEADERS}
    segment_counts = [row.get("n_segments", 1) for row in rows]
    return header_columns | {
        "n_segments": segment_counts,
        "fault": faults,
        "payload": payloads,
    }


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Group items into batches, yielding each batch once it reaches or exceeds `target_size`."""
    batch, batch_size = [], 0
    for item, item_size in sized_items:
        batch.append(item)
        batch_size += item_size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
