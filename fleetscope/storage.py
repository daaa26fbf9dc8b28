"""Helpers for directories and small files on any Spark file system, and for the shared scratch directory."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory, which is shared by all executors and survives executor loss.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. In local mode, it defaults
    to a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="fleetscope-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory, for plans that read it more than once."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    Use this instead of ``checkpoint_df`` in loops, where checkpoint size estimates would compound.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched from the JVM in one call instead of two per file."""
    string_utils = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils")
    return string_utils.join(" ", df._jdf.inputFiles()).split()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on a local file system, HDFS or an object store. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using Spark's default file system if the path has no scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def has(self, name: str) -> bool:
        """Check whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def file_size(self, name: str) -> int | None:
        """Return the size of a file in bytes, or None for a directory."""
        status = self._files.getFileStatus(self._at(name))
        return status.getLen() if status.isFile() else None

    def total_size(self, name: str) -> int:
        """Return the total size in bytes of all files in a directory and its subdirectories."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def data_files(self, name: str) -> dict[str, list[int]]:
        """Return ``[size, modification time]`` by full path for a file, or for all non-hidden files under a directory."""
        file_stats, pending_paths = {}, [self._at(name)]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                path = status.getPath()
                if path.getName().startswith((".", "_")):
                    continue
                if status.isFile():
                    file_stats[path.toString()] = [
                        status.getLen(),
                        status.getModificationTime(),
                    ]
                else:
                    pending_paths.append(path)
        return file_stats

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob pattern, or an empty list if the directory does not exist."""
        statuses = (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
