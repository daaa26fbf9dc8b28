"""Reader for directories with large numbers of small text files."""

from __future__ import annotations

import os
import re
from urllib.parse import quote, unquote_to_bytes, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetscope.storage import Folder, list_input_files

# File names that Spark's built-in readers skip.
_HIDDEN_FILE_PATTERN = re.compile(rb"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def read_small_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the name and text of each file as ``(file, body)``, including empty files.

    Locally mounted directories are listed and read on the executors, with subdirectories processed in
    parallel. Other paths fall back to Spark's reader, which keeps an entry for every file in driver memory.
    """
    parsed_uri = urlsplit(Folder(spark, path).uri())
    root = unquote_to_bytes(parsed_uri.path)
    is_mounted = parsed_uri.scheme == "file" and os.path.isdir(root)
    files_df = (
        _read_on_executors(spark, root)
        if is_mounted
        else _read_with_spark_reader(spark, path)
    )
    # Both readers return URL-encoded file names.
    return files_df.selectExpr(
        "url_decode(file) AS file", "make_valid_utf8(string(content)) AS body"
    )


def _get_task_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * 2


def _read_on_executors(spark: SparkSession, root: bytes) -> DataFrame:
    def list_directory(directory: bytes):
        with os.scandir(directory) as entries:
            for entry in entries:
                if not _HIDDEN_FILE_PATTERN.fullmatch(entry.name) and (
                    entry.is_file() or entry.is_dir()
                ):
                    yield entry.path, "file" if entry.is_file() else "folder"

    def read_file(path: bytes):
        with open(path, "rb") as file:
            return quote(os.path.basename(path), safe="+"), file.read()

    sc = spark.sparkContext
    dirs_rdd = sc.parallelize([root], 1)
    files_rdd = sc.emptyRDD()
    while True:
        entries_rdd = dirs_rdd.flatMap(list_directory).partitionBy(
            _get_task_count(spark)
        )
        counts_by_type = entries_rdd.values().countByValue()
        if "file" in counts_by_type:
            files_rdd = files_rdd.union(
                entries_rdd.filter(lambda entry: entry[1] == "file").keys()
            )
        if "folder" not in counts_by_type:
            return spark.createDataFrame(
                files_rdd.map(read_file),
                "file string, content binary",
                verifySchema=False,
            )
        dirs_rdd = entries_rdd.filter(lambda entry: entry[1] == "folder").keys()


def _read_with_spark_reader(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    # Spark lists zero-byte files but returns no rows for them.
    file_names = pa.table(
        {
            "file": pa.array(
                [uri.rpartition("/")[2] for uri in list_input_files(files_df)],
                pa.string(),
            )
        }
    )
    # Coalesce so that Spark does not launch a task for every few dozen small files.
    files_df = files_df.coalesce(_get_task_count(spark)).select(
        col("_metadata.file_name").alias("file"), "content"
    )
    empty_files_df = (
        spark.createDataFrame(file_names)
        .join(files_df, "file", "left_anti")
        .withColumn("content", lit(b""))
    )
    return files_df.unionByName(empty_files_df)
