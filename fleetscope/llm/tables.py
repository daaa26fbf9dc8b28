"""Helpers for reading corpus tables, materializing intermediate results and building document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from fleetscope.llm.batches import configure_arrow_batch_size
from fleetscope.storage import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Configure the session's Arrow batch size for long texts and read ``{base_path}/{table_name}.parquet``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back so that it survives executor loss.

    Unlike a checkpoint, the table is compressed and has a known size, and Spark cleans up the
    upstream shuffle files as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that matches results to their source row, even if the id is null or shared by other texts."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
