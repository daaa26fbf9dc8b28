"""Tests for reading and writing WARC files. The corrupt records are synthetic."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import duckdb
import pytest

from fleetscope.llm.queries import archived_pages
from fleetscope.llm.warc import read_warc, resolve_revisits, write_warc
from fleetscope.llm.warc_format import (
    RECORD_END,
    payload_of,
    read_records,
    build_record,
)
from fleetscope.sql_definitions import load_sql_definitions
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_folder, list_data_files

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-ENCODING:\r\n Chunked\r\n\r\n"


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return (
        build_record(
            (response_headers if segment_number == 1 else continuation_headers)
            | segment_headers,
            block,
        )
        + RECORD_END
    )


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            b"2;note=1\r\nab\r\nA\r\n0\r\n\r\n56789\r\n0\r\nTrailer: x\r\n\r\n",
            (b"ab0\r\n\r\n56789", None),
        ),
        (b"0\r\n\r\n", (b"", None)),
        (b"3\r\nab\r\n0\r\n\r\n", (None, "bad_chunking")),
        (b"2\r\nab\r\n", (None, "bad_chunking")),
    ],
)
def test_chunked_framing(body, expected):
    assert payload_of(CHUNKED_RESPONSE_HEADER + body, is_http=True) == expected


def test_reader_continues_after_corrupt_record():
    valid_record = build_record({"WARC-Type": "resource"}, b"fine") + RECORD_END
    archive = (
        valid_record
        + b"junk\r\nWARC/1.0\r\nContent-Length: x\r\n\r\n"
        + valid_record
        + valid_record[:-6]
    )
    expected = [
        (b"fine", None),
        (None, "malformed"),
        (b"fine", None),
        (None, "truncated"),
    ]
    assert [record[1:] for record in read_records(archive)] == expected
    assert [
        record[1:]
        for record in read_records(
            gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
        )
    ] == expected[2:]


def test_segments_are_validated_and_reassembled_across_files(spark, tmp_path):
    block = CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"
    parts = [
        (segment_number, block[start : start + 6])
        for segment_number, start in enumerate(range(0, len(block), 6), 1)
    ]

    def make_segments(origin_id: str, total_length: int = len(block)) -> list[bytes]:
        return [
            make_segment_record(
                origin_id,
                segment_number,
                part,
                total_length if segment_number == len(parts) else None,
            )
            for segment_number, part in parts
        ]

    records = (
        make_segments("a")
        + make_segments("a")[3:5]
        + make_segments("b")[:-1]
        + make_segments("c")[1:]
        + make_segments("d", total_length=5)
    )
    records += (
        make_segments("e")
        + [make_segment_record("e", 2, b"other!")]
        + make_segments("f")[:4]
        + make_segments("f")[5:]
    )
    random.Random(1).shuffle(records)
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    actual = read_warc(spark, str(tmp_path)).toArrow().sort_by("record_id")
    assert actual["payload"].to_pylist() == [b"abcde", *[None] * 5]
    missing = "missing_segment"
    assert actual["error"].to_pylist() == [
        None,
        missing,
        missing,
        "wrong_length",
        "conflicting_segments",
        missing,
    ]


def test_edge_case_pages_round_trip(spark, out_dir):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\0" * 9
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        warc_like_html,
        warc_like_html,
        warc_like_html,
        generate_prose(1, 50_000),
        warc_like_html,
    ]
    ids = [0, 1, 2, 3, 4, 5, 6, 6, 7, 8, None]
    urls = [None, "http://example.org/\r\nWARC-Type: revisit"] + [
        "http://example.org/"
    ] * 9
    pages_df = with_clashing_columns(table(spark, PAGES_SCHEMA, zip(ids, urls, htmls)))
    write_warc(
        pages_df, out_dir, segment_bytes=201, chunk_bytes=33, records_per_file=500
    )
    assert b"WARC-Type: continuation" in b"".join(
        gzip.decompress(Path(file).read_bytes()) for file in list_data_files(out_dir)
    )

    resolved_df = resolve_revisits(
        with_clashing_columns(read_warc(spark, out_dir)), ["page_id", "payload"]
    )
    rows = resolved_df.toArrow().sort_by("page_id").to_pylist()
    assert [(row["original"] or row)["payload"].decode() for row in rows] == [
        html or "" for html in htmls
    ]
    assert {
        row["page_id"]: row["original"]["page_id"]
        for row in rows
        if row["record_type"] == "revisit"
    } == {5: 4, 7: 6, None: 6}
    assert collect_ordered_by_id(resolved_df, "url", "page_id")[:2] == [
        None,
        "http://example.org/%0D%0AWARC-Type: revisit",
    ]
    assert_clashing_columns_preserved(resolved_df)


def test_empty_input_produces_no_records(spark, out_dir):
    write_warc(table(spark, PAGES_SCHEMA, []), out_dir)
    assert resolve_revisits(read_warc(spark, out_dir)).count() == 0


def test_full_table_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{get_data_folder('sf0.01')}/pages.parquet").create_view(
        "pages"
    )
    expected = connection.sql(load_sql_definitions()["archived_pages"]).to_arrow_table()
    assert_same_rows(archived_pages(spark, get_data_folder("sf0.01")), expected)
