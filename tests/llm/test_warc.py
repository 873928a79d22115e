"""Tests that WARC payloads round-trip and corrupt records are distinguished from valid ones."""

import gzip
import hashlib
import random
from datetime import date

import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, warc_format
from tallyhouse.llm.definitions import ARCHIVED_PAGES_SQL
from tallyhouse.llm.warc import WarcLayout, index_pages, read_warc, write_warc
from tests.llm.support import table
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

CAPTURE_DATE = date(2024, 1, 1)
TINY_LAYOUT = WarcLayout(file_bytes=2_000, segment_bytes=333, chunk_bytes=50)
# A synthetic payload that mimics the surrounding HTTP and WARC framing.
WARC_LIKE_PAYLOAD = "\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n商"
PAGES = [
    (1, None, None),
    (2, "http://example.org/a b\r\nWARC-Type: x", ""),
    (3, "http://example.org/é", WARC_LIKE_PAYLOAD * 2_000),
    *((page_id, "u", "é" * 500) for page_id in (4, 6, 5, 5, None)),
    *((page_id, "u", "x" * 999) for page_id in (7, 8, 8)),
    (8, "u", "another page under the same id"),
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_edge_case_pages_round_trip_when_segments_span_files(either_spark, tmp_path):
    output_dir = tmp_path / "an archive"
    write_warc(
        make_pages_df(either_spark, PAGES), output_dir, CAPTURE_DATE, TINY_LAYOUT
    )
    expected = set()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 6)
            if len(payload) == 1000 and page_id != 6
            else ("response", None)
        )
        expected.add(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    records_df = read_warc(either_spark, output_dir)
    assert_same_rows(index_pages(records_df).collect(), list(expected))
    first, second, third = collect_sorted_rows(
        records_df.filter("page_id <= 3"), "page_id", "url", "n_segments"
    )
    assert (first[1], second[1]) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
    )
    assert third[2] > 250 and len(list(output_dir.glob("*.warc.gz"))) > 20


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), tmp_path, CAPTURE_DATE)
    assert index_pages(read_warc(spark, tmp_path)).isEmpty()


def test_reports_faults_for_corrupt_records(spark, tmp_path):
    # The records are synthetic test data, and most are deliberately corrupted.
    payload = random.Random(1).randbytes(1_500)
    response = warc_format.build_http_response(payload, 64)

    def make_segments(record_id, block=response):
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": CAPTURE_DATE,
        }
        fields |= {"WARC-Target-URI": "u", "Content-Type": "application/http"}
        return list(warc_format.serialize_segmented_record(fields, block, 150))

    records = make_segments("sound") + make_segments("sound")[2:5]
    records += make_segments("headless")[1:] + make_segments("tailless")[:-1]
    records += make_segments("gap")[:3] + make_segments("gap")[4:]
    records += make_segments("clash") + make_segments("clash", response[::-1])[1:2]
    records += [
        segment.replace(b"Total-Length: ", b"Total-Length: 1")
        for segment in make_segments("long")
    ]
    records += make_segments("unframed", response[:-9])
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    assert collect_sorted_rows(
        read_warc(spark, tmp_path), "record_id", "fault", "payload"
    ) == [
        ("clash", "conflicting segments", None),
        ("gap", "missing segment", None),
        ("headless", "missing segment", None),
        ("long", "wrong total length", None),
        ("sound", None, payload),
        ("tailless", "missing segment", None),
        ("unframed", "broken transfer framing", None),
    ]
    (tmp_path / "c.warc").write_bytes(make_segments("cut")[0][:-20])
    with pytest.raises(Exception, match="c.warc: record cut is cut short"):
        read_warc(spark, tmp_path).collect()


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"A;name=value\r\n0123456789\r\n1\r\n!\r\n000\r\nExpires: never\r\n\r\n",
            b"0123456789!",
        ),
        (b"0\r\n\r\n", b""),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"-1\r\n\r\n0\r\n\r\n", None),
        (b"1\r\na\r\n", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    chunked_headers = (
        b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
    )
    assert warc_format.extract_http_payload(chunked_headers + body) == payload
    assert warc_format.extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.archived_pages(spark, sample_dir), sample_dir, ARCHIVED_PAGES_SQL
    )
