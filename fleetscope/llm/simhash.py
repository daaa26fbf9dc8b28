"""Near-duplicate detection using SimHash and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An index from
(position, byte) to fingerprints counts the matches per pair, and only pairs that reach this
threshold are verified. A single index over the whole corpus would have just 2,048 posting lists and
take quadratic time, so one is built per bucket. Each bucket holds at most a few hundred distinct
fingerprints, and every pair within the distance shares a bucket. No edge is missed, regardless of
the size of a duplicate cluster.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    struct,
)

from fleetscope.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    make_text_udf,
    find_run_starts,
    iter_slices_by_size,
    to_binary_or_empty,
)
from fleetscope.llm.components import label_connected_components
from fleetscope.llm.tables import document_key, materialize_table, unique_column_name
from fleetscope.operators.joins import join_skewed

MAX_BUCKET_SIZE = 512

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_PAIRS_PER_BATCH = 1 << 19


def simhash_fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null text and text without words have fingerprint 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, start, None) for start in range(shingle_size))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(hash_batch)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles), "little", signed=True
        )

    return make_text_udf(
        lambda texts: [compute_simhash(text) for text in texts.to_pylist()], pa.int64()
    )(to_binary_or_empty(text_column))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, including
    documents without words. Duplicate rows are preserved. ``component_id`` is null only if every id
    in the cluster is null.
    """
    clusters = _assign_clusters(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return clusters.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, preserving all columns."""
    key_column = unique_column_name(docs, "key")
    clusters = _assign_clusters(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_keys = clusters.filter(col("key") == col("first")).select(
        col("key").alias(key_column)
    )
    # Match the key types exactly so that dropDuplicates can reuse the join's shuffle.
    keyed_docs = docs.withColumn(
        key_column,
        document_key(id_column, text_column).cast(
            canonical_keys.schema[key_column].dataType
        ),
    )
    return (
        keyed_docs.join(canonical_keys.distinct(), key_column)
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``(key, fingerprint, first)``, where ``first`` is the key of the cluster's canonical document."""
    columns = document_key(id_column, text_column), simhash_fingerprint(
        text_column, shingle_words
    )
    fingerprints = materialize_table(
        docs.select(*columns).toDF("key", "fingerprint"), "fingerprints"
    )
    rank = struct(isnull("key.id").alias("unnumbered"), "key")
    distinct_fingerprints = materialize_table(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank")),
        "distinct-fingerprints",
    )

    labels = label_connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    min_ranks = (
        distinct_fingerprints.join(labels, "fingerprint")
        .groupBy("label")
        .agg(F.min("rank").alias("best"))
    )
    labeled_fingerprints = distinct_fingerprints.join(
        join_skewed(labels, min_ranks, ["label"]), "fingerprint", "left"
    )
    canonical_keys = labeled_fingerprints.select(
        "fingerprint", coalesce("best", "rank")["key"].alias("first")
    )
    return join_skewed(fingerprints, canonical_keys, ["fingerprint"])


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all pairs within ``max_distance``.

    Each bucket emits fewer edges than it has members, so dense clusters are not expanded into all pairs.
    """
    if not 0 <= max_distance <= 7 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "The distance must be from 0 to 7 bits, and a cell must hold 2^distance fingerprints."
        )
    buckets = _build_candidate_buckets(
        distinct_fingerprints.select("fingerprint"), max_distance, max_bucket_size
    )
    return buckets.mapInArrow(
        partial(_iter_link_batches, max_distance=max_distance), "one long, other long"
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Group fingerprints into ``members`` lists so that every pair within ``max_distance`` shares a bucket.

    Buckets larger than ``max_bucket_size`` are split by dividing their varying bits into
    ``max_distance + 1`` bands. A pair within the distance matches on at least one whole band, so each
    fingerprint is assigned to one new bucket per band.
    """
    num_bands = max_distance + 1

    @arrow_udf("array<long>")
    def split_into_bands(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            _split_bit_masks(varying_bits.to_numpy(), num_bands).tolist(),
            pa.list_(pa.int64()),
        )

    initial_bands = lit(_split_bit_masks(np.array([-1]), num_bands)[0].tolist()).cast(
        "array<long>"
    )
    pending = fingerprints.withColumns(
        {"mask": lit(0).cast("long"), "groups": initial_bands}
    )
    bucket_dfs = []
    while True:
        masks = pending.select("fingerprint", "mask", explode("groups").alias("group"))
        members = masks.selectExpr(
            "fingerprint",
            "mask | group AS mask",
            "fingerprint & (mask | group) AS bits",
        )
        members = members.distinct() if bucket_dfs else members
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        bucket_stats = members.groupBy("mask", "bits").agg(
            count("*").alias("size"), varying_bits
        )
        bucket_stats = materialize_table(bucket_stats.filter("size > 1"), "cells")

        small_bucket_members = members.join(
            bucket_stats.filter(col("size") <= max_bucket_size),
            ["mask", "bits"],
            "left_semi",
        )
        bucket_dfs.append(
            small_bucket_members.groupBy("mask", "bits").agg(
                collect_list("fingerprint").alias("members")
            )
        )
        oversized_buckets = bucket_stats.filter(col("size") > max_bucket_size)
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, bucket_dfs).select("members")
        splits = oversized_buckets.select(
            "mask", "bits", split_into_bands("varying").alias("groups")
        )
        pending = materialize_table(
            members.join(splits, ["mask", "bits"]).drop("bits"), "crowded-cells"
        )


def _split_bit_masks(masks: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each mask into ``num_bands`` masks of consecutive set bits, as evenly as possible."""
    bit_values = masks[:, None] & (1 << np.arange(64))
    ranks = np.cumsum(bit_values != 0, axis=1)
    band_ids = (ranks - 1) * num_bands // ranks[:, -1:]
    return np.column_stack(
        [
            np.bitwise_or.reduce(bit_values * (band_ids == band), axis=1)
            for band in range(num_bands)
        ]
    )


def _iter_link_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for bucket_slice in iter_slices_by_size(bucket_sizes**2, _PAIRS_PER_BATCH):
            fingerprints = batch["members"][bucket_slice].flatten().to_numpy()
            left, right = _find_candidate_pairs(
                fingerprints,
                sizes_to_parent_indices(bucket_sizes[bucket_slice]),
                8 - max_distance,
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            nodes, node_ids = np.unique(fingerprints, return_inverse=True)
            roots = nodes[
                _find_component_roots(
                    len(nodes), node_ids[left[is_match]], node_ids[right[is_match]]
                )
            ]
            yield pa.record_batch(
                {"one": roots[roots != nodes], "other": nodes[roots != nodes]}
            )


def _find_candidate_pairs(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints that share a bucket and match in at least ``min_matches`` byte positions."""
    terms = (
        (bucket_ids[:, None] * 8 + np.arange(8)) * 256
        + fingerprints.view(np.uint8).reshape(-1, 8)
    ).ravel()
    order = np.argsort(terms, kind="stable")
    postings = order // 8
    starts = find_run_starts(terms[order])
    list_start = np.repeat(starts, np.diff(starts, append=len(order)))

    # Pair each posting with all preceding entries in its posting list.
    num_preceding = np.arange(len(order)) - list_start
    right = sizes_to_parent_indices(num_preceding)
    left = (
        list_start[right]
        + np.arange(len(right))
        - sizes_to_offsets(num_preceding)[right]
    )
    pairs, match_counts = np.unique(
        postings[left] * len(fingerprints) + postings[right], return_counts=True
    )
    return np.divmod(pairs[match_counts >= min_matches], len(fingerprints))


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
