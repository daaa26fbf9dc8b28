"""Writing web pages to WARC archives, and reading archives back into whole records.

The segments of a long record may lie in any files and in any order. Only they are shuffled; all
other records are decoded by the task that reads them.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fleetscope.llm.batches import SLICE_BYTES, to_binary_or_empty
from fleetscope.llm.tables import materialize_table, unique_column_name
from fleetscope.llm.warc_format import (
    RECORD_END,
    build_http_response,
    payload_of,
    read_records,
    record_id,
    build_segmented_records,
    parse_int64,
)
from fleetscope.operators.joins import broadcast_if_small, join_skewed

_RECORD_FIELDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "date": pa.string(),
    "refers_to": pa.string(),
    "file": pa.string(),
}
_DECODED_PAYLOAD_TYPE = pa.struct({"payload": pa.binary(), "error": pa.string()})
_SEGMENT_FIELDS = {
    "origin": pa.string(),
    "number": pa.int64(),
    "total": pa.int64(),
    "is_http": pa.bool_(),
}
_PARSED_SCHEMA = pa.schema(
    [*_RECORD_FIELDS.items(), *_DECODED_PAYLOAD_TYPE, *_SEGMENT_FIELDS.items()]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    records_per_file: int = 4096,
    captured_at: datetime | None = None,
) -> None:
    """Write ``(page_id, url, html)`` as gzipped archives into the new folder ``path``, one record per row.

    Among pages with the same html of at least ``min_revisit_bytes``, the smallest id gets the
    response, and the others revisit it. Blocks longer than ``segment_bytes`` go on in continuation
    records, which together with ``records_per_file`` bounds the size of a file.

    Null html is empty. A null id or url is left out of the record, and a null id comes last; equal
    ids go by url. A repeated row is written again as the same record. Other columns are ignored.
    """
    columns = (
        col("page_id").cast("long"),
        make_valid_utf8("url"),
        to_binary_or_empty("html"),
    )
    pages = (
        pages.select(*columns)
        .toDF("page_id", "url", "html")
        .withColumn("digest", sha2("html", 256))
    )
    first = F.min(
        struct(isnull("page_id").alias("unnumbered"), "page_id", "url")
    ).alias("original")
    payloads = pages.where(length("html") >= min_revisit_bytes).groupBy("digest")
    originals = materialize_table(
        payloads.agg(first, count("*").alias("n")).where("n > 1").drop("n"),
        "warc-originals",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialise = partial(
        _serialise_pages,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    records = pages.join(broadcast_if_small(originals), "digest", "left").mapInArrow(
        serialise, "record binary"
    )
    # The text writer passes bytes through as they are, and commits files on any of Spark's file systems.
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = records.select(col("record").cast("string")).write.options(**options)
    writer.text(path, compression="gzip", lineSep=RECORD_END.decode())


def _serialise_pages(
    batches: Iterator[pa.RecordBatch], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    def records_of(page: dict) -> Iterator[bytes]:
        both = page, page["original"] or page
        own_id, original_id = (
            record_id(repr((one["page_id"], one["url"], page["digest"])))
            for one in both
        )
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": own_id,
            "WARC-Date": date,
            "WARC-Target-URI": page["url"],
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        head, body = build_http_response(page["html"], chunk_bytes)
        if own_id == original_id:
            return build_segmented_records(fields, head + body, segment_bytes)
        revisit = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        return build_segmented_records(fields | revisit, head, len(head))

    for batch in batches:
        records = [record for page in batch.to_pylist() for record in records_of(page)]
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The whole records of all plain or gzipped archives under ``path``; a file must fit in a task's memory.

    Columns: ``record_id, record_type, page_id, url, date, refers_to, file, payload, error``. An HTTP
    payload is the body without its chunked framing. A revisit has none; see ``resolve_revisits``.
    A record that was written twice is read twice, and an absent field is null.

    Damage never stops the job. It gives a row with a null payload and an ``error``: ``malformed``,
    ``truncated``, ``bad_chunking``, ``missing_segment``, ``conflicting_segments`` or ``wrong_length``.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )

    def parsed(segments: bool) -> DataFrame:
        return files.mapInArrow(
            partial(_parse_archives, segments=segments),
            from_arrow_schema(_PARSED_SCHEMA),
        )

    return (
        parsed(segments=False)
        .drop(*_SEGMENT_FIELDS)
        .unionByName(_reassemble_segments(parsed(segments=True)))
    )


def _parse_archives(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[pa.RecordBatch]:
    """Either the segments of some archives, with their raw blocks, or the other records, decoded."""

    def rows_of(file: str, archive: bytes) -> Iterator[dict]:
        for fields, block, error in read_records(archive):
            own_id = fields.get("warc-record-id")
            kind = fields.get("warc-type")
            origin = fields.get("warc-segment-origin-id", own_id)
            number = parse_int64(fields.get("warc-segment-number"))
            if segments != (number is not None and origin is not None and not error):
                continue
            is_http = (
                fields.get("content-type", "").lower().startswith("application/http")
            )
            if not segments and not error:
                block, error = (
                    (None, None) if kind == "revisit" else payload_of(block, is_http)
                )
            yield {
                "record_id": own_id,
                "record_type": kind,
                "page_id": parse_int64(fields.get("page-id")),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "file": file,
                "payload": block,
                "error": error,
                "origin": origin,
                "number": number,
                "total": parse_int64(fields.get("warc-segment-total-length")),
                "is_http": is_http,
            }

    for batch in batches:
        for file, content in zip(batch["path"], batch["content"]):
            yield from _to_record_batches(rows_of(file.as_py(), content.as_py()))


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 256 + len(row["payload"] or b"")
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(held, _PARSED_SCHEMA)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, _PARSED_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Whole records from segments: grouped by origin, ordered by number, checked, joined and decoded."""
    is_first = col("number") == 1
    gathered = segments.groupBy("origin").agg(
        F.min(struct((~is_first).alias("is_later"), *_RECORD_FIELDS, "is_http")).alias(
            "first"
        ),
        sort_array(
            collect_set(struct("number", col("payload").cast("string").alias("block")))
        ).alias("parts"),
        F.max("total").alias("total"),
        greatest(count_if(is_first), lit(1)).cast("int").alias("copies"),
    )
    numbers = col("parts.number")
    block = array_join("parts.block", "").cast("binary")
    fault = (
        when(F.size(array_distinct(numbers)) < F.size(numbers), "conflicting_segments")
        .when(
            (numbers != sequence(lit(1), F.size(numbers))) | isnull("total"),
            "missing_segment",
        )
        .when(length(block) != col("total"), "wrong_length")
    )
    body = arrow_udf(_decode_payloads, from_arrow_type(_DECODED_PAYLOAD_TYPE))(
        block, "first.is_http"
    )
    whole = gathered.select(
        "origin", "first.*", "copies", fault.alias("fault"), body.alias("body")
    )
    whole = whole.withColumns(
        {
            "record_id": col("origin"),
            "payload": when(isnull("fault"), col("body.payload")),
            "error": coalesce("fault", "body.error"),
        }
    )
    return whole.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *_RECORD_FIELDS, "payload", "error"
    )


def _decode_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    return pa.array(
        map(payload_of, blocks.to_pylist(), is_http.to_pylist()), _DECODED_PAYLOAD_TYPE
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``: these columns of the record that each one ``refers_to``; null if there is none.

    The columns are shuffled, so reduce payloads to what is needed first.
    """
    found = unique_column_name(records, "found")
    originals = records.where("refers_to IS NULL").groupBy(
        col("record_id").alias("refers_to")
    )
    lookup = originals.agg(F.max(struct(*columns)).alias(found))
    revisits = records.where("refers_to IS NOT NULL").select(
        "refers_to", struct("*").alias("record")
    )
    resolved = join_skewed(revisits, lookup, ["refers_to"], "left").select(
        "record.*", found
    )
    everything = records.where("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )
    return everything.withColumn("original", col(found)).drop(found)
