"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from fleetscope.storage import checkpoint_df

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48
_NUM_SALTS = 32
# Size the Bloom filter to the broadcast threshold; each 64-bit word is stored as a 16-byte row.
_BLOOM_FILTER_WORDS = BROADCAST_THRESHOLD_BYTES // 16


def _fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    size_bytes = df.agg(
        F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (size_bytes or 0) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` is within the limit, or a sort-merge join otherwise.

    Spark only has a size estimate for a derived table, and learns the actual size after it has already
    shuffled the other, much larger side. Measuring scans ``df``, so checkpoint expensive inputs first.
    """
    return df.hint("broadcast" if _fits_size_limit(df, limit_bytes) else "merge")


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join where a single hot key may account for most of ``df``.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides come
    directly from a shuffle and nothing downstream relies on that partitioning. A lookup aggregated
    by the same keys would prevent this, so the join uses the keys packed into a struct instead.
    A lookup that turns out to be small is still broadcast.
    """
    join_key = struct(*keys).alias("_keys")
    keyed_lookup = lookup.dropna(subset=list(keys)).select("*", join_key).drop(*keys)
    return df.select("*", join_key).join(keyed_lookup, "_keys", how).drop("_keys")


def semi_join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    limit_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows whose ``key`` is in ``lookup``, where a few hot keys account for most of ``df``.

    ``lookup`` is broadcast if it fits the limit. Otherwise a Bloom filter of its keys is broadcast, and
    only rows that pass it are shuffled, with the join key salted by the ``spread_by`` column.
    """
    lookup = checkpoint_df(lookup.select(key))
    if _fits_size_limit(lookup, limit_bytes):
        return df.join(broadcast(lookup), key, "left_semi")
    salted = _prefilter_with_bloom(df, lookup, key).withColumn(
        "_salt", pmod(F.hash(spread_by), _NUM_SALTS)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    ).hint("merge")
    return salted.join(replicated_lookup, [key, "_salt"], "left_semi").drop("_salt")


def _prefilter_with_bloom(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup``, plus a few false positives. Each key sets four bits of one word."""
    hash_expr = f"xxhash64({key})"
    word_index = expr(
        f"pmod(shiftright({hash_expr}, 24), {_BLOOM_FILTER_WORDS}) AS _word"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom = lookup.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom), "_word")
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).select(df.columns)


def with_exists_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``lookup`` has a row with the same keys."""
    existing_keys = lookup.select(*keys).distinct().withColumn(flag_column, lit(True))
    return df.join(existing_keys, list(keys), "left").withColumn(
        flag_column, isnotnull(flag_column)
    )
