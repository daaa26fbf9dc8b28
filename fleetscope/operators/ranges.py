"""Range partitioning based on estimated uncompressed data size.

Spark sizes shuffle partitions by compressed bytes and never exceeds the configured partition count.
Events compress so well that such a partition can expand to gigabytes when grouped and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nvl, octet_length

TARGET_PARTITION_BYTES = 32 * 1024 * 1024
# Smaller partitions are not worth the task and file overhead, even if cores stay idle.
_MIN_PARTITION_BYTES = 1024 * 1024
_FIELD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size in bytes of each row of a flat table."""
    byte_lengths = (
        nvl(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return sum(byte_lengths, lit(_FIELD_BYTES * len(df.columns)).cast("bigint"))


def estimate_table_bytes(df: DataFrame) -> int:
    """Sum ``estimate_row_bytes`` over all rows. Triggers a scan of ``df``."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def range_partition_by_size(
    df: DataFrame, columns: Sequence[str], total_bytes: int
) -> DataFrame:
    """Range partition ``df`` by ``columns`` into partitions of up to roughly ``TARGET_PARTITION_BYTES``.

    ``total_bytes`` is the estimated size of ``df``. Grouping the result by these columns, or a superset
    of them, needs no further shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bytes // TARGET_PARTITION_BYTES + 1,
        min(total_bytes // _MIN_PARTITION_BYTES, parallelism),
    )
    return df.repartitionByRange(num_partitions, *columns)
