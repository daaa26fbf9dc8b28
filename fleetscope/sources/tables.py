"""Locate and read the input tables.

Every job takes a *source*: either a mapping from table names to DataFrames or a directory path. In a
directory, a table is stored as ``NAME.parquet`` or ``NAME.jsonl``, each a single file or a directory of
files. Bundles may also be plain YAML files under ``bundle_docs.yaml/``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, regexp_extract, try_url_decode

from fleetscope.functions.columns import materialize_column
from fleetscope.sources.schemas import SCHEMAS
from fleetscope.sources.small_files import read_small_files
from fleetscope.storage import Folder, escape_glob

Source = str | Mapping[str, DataFrame]

_FORMATS = {"parquet": "parquet", "jsonl": "json", "yaml": "binaryFile"}
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_BUNDLE_FILE_PATTERN = r"\A(-?[0-9]+)\.(-?[0-9]+)\.(.*)\z"
_UPLOAD_KEY = ["doc_id", "bundle_id", "file_name"]
_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def read_table(
    spark: SparkSession,
    source: Source,
    table_name: str,
    files: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema, optionally limited to ``files`` from ``list_table_files``."""
    if isinstance(source, Mapping):
        return source[table_name]
    folder = Folder(spark, source)
    entry, file_format = _locate_table(folder, table_name)
    if file_format == "binaryFile":
        return (
            _read_uploads(spark, f"{folder.path}/{entry}")
            .dropna(subset=_UPLOAD_KEY)
            .drop("file")
        )
    paths = (
        f"{folder.path}/{entry}"
        if files is None
        else [escape_glob(file) for file in files]
    )
    return _drop_corrupt_records(
        spark.read.load(paths, file_format, SCHEMAS[table_name]), file_format
    )


def list_table_files(
    spark: SparkSession, source: str, table_name: str
) -> dict[str, list[int]]:
    """Return the size and modification time of each of a table's data files, keyed by path."""
    folder = Folder(spark, source)
    return folder.data_files(_locate_table(folder, table_name)[0])


def read_tables(
    spark: SparkSession, source: Source, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, source, table_name) for table_name in table_names]


def read_stream(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into micro-batches sized for the cluster."""
    if isinstance(source, Mapping):
        return source[table_name]
    folder = Folder(spark, source)
    entry, file_format = _locate_table(folder, table_name)
    return _drop_corrupt_records(
        _open_file_stream(spark, folder, entry, file_format, SCHEMAS[table_name]),
        file_format,
    )


def read_malformed_input(
    spark: SparkSession, source: Source, table_name: str, streaming: bool = False
) -> DataFrame | None:
    """Return a table's rejected input as ``(file, reason, content)``, or None if its format never rejects any.

    The reason is 'torn_line' for a corrupt JSON line or 'bad_file_name' for an upload with an invalid name.
    """
    if isinstance(source, Mapping):
        return None
    folder = Folder(spark, source)
    entry, file_format = _locate_table(folder, table_name)
    path = f"{folder.path}/{entry}"
    schema = f"{SCHEMAS[table_name]}, {_CORRUPT_RECORD_COLUMN} string"
    if file_format == "binaryFile":
        misnamed_df = _read_uploads(spark, path).filter(
            " OR ".join(f"{column} IS NULL" for column in _UPLOAD_KEY)
        )
        return misnamed_df.selectExpr(
            "file", "'bad_file_name' AS reason", "body AS content"
        )
    if file_format == "json":
        raw_df = (
            _open_file_stream(spark, folder, entry, file_format, schema)
            if streaming
            else spark.read.json(path, schema)
        )
        # Prevent filter pushdown: the parser would skip a line at its first field, before detecting that it is corrupt.
        is_corrupt = materialize_column(isnull(raw_df.columns[0])).alias("is_torn")
        corrupt_df = raw_df.select(
            "_metadata.file_path", _CORRUPT_RECORD_COLUMN, is_corrupt
        ).filter("is_torn")
        return corrupt_df.selectExpr(
            "file_path AS file",
            "'torn_line' AS reason",
            f"{_CORRUPT_RECORD_COLUMN} AS content",
        )
    return None


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def bundle_file_name(bundle_id: int, doc_id: int, file_name: str) -> str:
    """The name of an upload in ``bundle_docs.yaml/``: ``BUNDLE_ID.DOC_ID.FILE_NAME``, URL-quoted."""
    return f"{bundle_id}.{doc_id}.{quote(file_name, safe='')}"


def _read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read uploads as ``bundle_docs`` rows plus ``file``. Unparseable file name parts become null."""
    return read_small_files(spark, path).select(
        regexp_extract("file", _BUNDLE_FILE_PATTERN, 2)
        .try_cast("bigint")
        .alias("doc_id"),
        regexp_extract("file", _BUNDLE_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("bundle_id"),
        try_url_decode(regexp_extract("file", _BUNDLE_FILE_PATTERN, 3)).alias(
            "file_name"
        ),
        "body",
        "file",
    )


def _open_file_stream(
    spark: SparkSession, folder: Folder, entry: str, file_format: str, schema: str
) -> DataFrame:
    # The file stream source accepts a directory or a glob pattern, but not a single file path.
    is_dir = folder.file_size(entry) is None
    path = (
        f"{folder.path}/{entry}"
        if is_dir
        else f"{escape_glob(folder.path)}/{{{entry}}}"
    )
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes).load(
        path, file_format, schema
    )


def _drop_corrupt_records(df: DataFrame, file_format: str) -> DataFrame:
    """Drop the null rows produced by corrupt JSON lines. Use ``read_malformed_input`` to retrieve those lines."""
    return df.filter(isnotnull(df.columns[0])) if file_format == "json" else df


def _locate_table(folder: Folder, table_name: str) -> tuple[str, str]:
    """Return the directory entry that holds the table, and its Spark format."""
    for suffix, file_format in _FORMATS.items():
        if folder.has(f"{table_name}.{suffix}"):
            return f"{table_name}.{suffix}", file_format
    raise FileNotFoundError(
        f"{folder.path} holds neither {table_name}.parquet nor {table_name}.jsonl"
    )
