"""Nearest-neighbour search over sets, using Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
)

from fleetscope.operators.joins import join_skewed
from fleetscope.operators.ordered import ChunkedOrdering, with_previous
from fleetscope.storage import checkpoint_df

NUM_TREES = 64
GUARANTEED_SIMILARITY_THRESHOLD = 0.7
SIMILARITY_TOLERANCE = 0.1
# Prevents floating-point error from pruning a pair that lies exactly on a bound.
_EPSILON = 1e-9


def find_nearest_sets(
    sets: DataFrame, min_similarity: float = 0.5, trees: int = NUM_TREES
) -> DataFrame:
    """Find an approximate nearest neighbour for each non-empty set, as ``(id, other_id, similarity)``.

    Input rows are ``(id, items)`` with 64-bit items. A set with an exact duplicate is always matched to
    it. A set whose best similarity is at least ``GUARANTEED_SIMILARITY_THRESHOLD`` always gets a
    neighbour within ``SIMILARITY_TOLERANCE`` of that optimum. Other sets get the best candidate found.
    Reported similarities are exact and never below ``min_similarity``.

    ``find_minhash_neighbours`` provides initial matches at linear cost. An exact search then looks only
    for neighbours that improve on them by ``SIMILARITY_TOLERANCE``, which avoids pairwise comparison
    of near-duplicates.
    """
    normalized = checkpoint_df(
        sets.select("id", sort_array(array_distinct("items")).alias("items")).filter(
            "size(items) > 0"
        )
    )
    distinct_sets = checkpoint_df(
        normalized.groupBy("items").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
    )
    duplicates = normalized.join(
        distinct_sets.filter("id != last_id").withColumnRenamed("id", "first_id"),
        "items",
    ).selectExpr(
        "id", "IF(id = first_id, last_id, first_id) AS other_id", "1D AS similarity"
    )
    candidates = find_minhash_neighbours(distinct_sets, trees).filter(
        col("similarity") >= min_similarity
    )
    symmetric_pairs = candidates.selectExpr(
        "stack(2, id, other_id, other_id, id) AS (id, other_id)", "similarity"
    )
    initial_matches = checkpoint_df(
        _select_best_match(duplicates.unionByName(symmetric_pairs))
    )
    refined_matches = _refine_neighbours(distinct_sets, initial_matches).filter(
        col("similarity") >= min_similarity
    )
    return _select_best_match(initial_matches.unionByName(refined_matches))


def find_minhash_neighbours(
    distinct_sets: DataFrame, trees: int = NUM_TREES
) -> DataFrame:
    """Return ``(id, other_id, similarity)`` for distinct sets that are adjacent in any tree of a MinHash forest.

    Each tree orders a set's items by its own hash function, then sorts the sets by those lists (Bawa
    et al., 2005). Sets sharing a prefix of d items form a bucket, which the next item splits, down to
    single sets. There is one pair per set and tree, so a set is compared with at most ``2 * trees``
    others. This finds near neighbours, but not always the nearest: most variants of a common base set
    are adjacent only to other variants.
    """
    paths = distinct_sets.withColumn(
        "tree", explode(sequence(lit(1), lit(trees)))
    ).select(
        "id",
        "tree",
        expr("sort_array(transform(items, item -> xxhash64(tree, item))) AS path"),
    )
    pairs = with_previous(
        paths, ChunkedOrdering(["tree"], ["path"], chunk=None), ["id", "path"]
    ).dropna(subset="previous")
    # Hashing a single 64-bit value is collision-free, so paths overlap exactly as their sets do.
    return pairs.select(
        "id",
        col("previous.id").alias("other_id"),
        _jaccard_similarity("path", "previous.path"),
    )


def _refine_neighbours(
    distinct_sets: DataFrame, initial_matches: DataFrame
) -> DataFrame:
    """Return ``(id, other_id, similarity)`` for candidates that may improve on the initial matches.

    The result includes every pair that reaches ``GUARANTEED_SIMILARITY_THRESHOLD`` and improves on an
    initial match by ``SIMILARITY_TOLERANCE``.

    With items sorted by ascending frequency, the overlap of two sets is limited to the items each has
    from their first shared item onwards (Xiao et al., 2008). This bounds similarity by size and position
    alone, so whole groups of sets with the same item, size and position are pruned before any pair is
    generated. A bitmap filter prunes most remaining pairs: two sets differ in at least as many items as
    their bitmaps differ in bits (Sandes et al., 2020). If even the rarest items are frequent, the number
    of bitmap comparisons is quadratic in the number of sets.
    """
    threshold = (
        greatest(
            col("similarity") + SIMILARITY_TOLERANCE,
            lit(GUARANTEED_SIMILARITY_THRESHOLD),
        )
        - _EPSILON
    )
    sorted_sets = checkpoint_df(
        _sort_items_by_frequency(distinct_sets)
        .join(initial_matches, "id", "left")
        .select("id", "items", "bits", threshold.alias("goal"))
    )
    prefixes = (
        sorted_sets.selectExpr(
            "id",
            "bits",
            "goal",
            "size(items) AS size",
            "posexplode(items) AS (pos, item)",
        )
        .selectExpr("id", "bits", "goal", "item", "size", "size - pos AS rest")
        .filter(
            col("rest") >= (GUARANTEED_SIMILARITY_THRESHOLD - _EPSILON) * col("size")
        )
    )
    other_prefixes = prefixes.select(
        "item",
        *(col(name).alias(f"other_{name}") for name in ("id", "bits", "size", "rest")),
    )
    group_keys = ["item", "other_size", "other_rest"]
    probes = join_skewed(
        prefixes.filter("rest >= goal * size"),
        other_prefixes.select(*group_keys).distinct(),
        ["item"],
    )
    filtered_probes = probes.filter(
        "least(rest, other_rest) >= goal * (size + other_size - least(rest, other_rest))"
    )
    candidates = (
        join_skewed(filtered_probes, other_prefixes, group_keys)
        .filter(
            "id != other_id AND bit_count(bits ^ other_bits) * (1 + goal) <= (size + other_size) * (1 - goal)"
        )
        .select("id", "other_id")
        .distinct()
    )
    with_items = join_skewed(candidates, sorted_sets.select("id", "items"), ["id"])
    pairs = join_skewed(
        with_items,
        sorted_sets.selectExpr("id AS other_id", "items AS other_items"),
        ["other_id"],
    )
    return pairs.select("id", "other_id", _jaccard_similarity("items", "other_items"))


def _sort_items_by_frequency(distinct_sets: DataFrame) -> DataFrame:
    """Sort each set's ``items`` by ascending frequency and add ``bits``, a bitmap in which each item flips one bit."""
    postings = distinct_sets.select("id", explode("items").alias("item"))
    return (
        join_skewed(postings, postings.groupBy("item").count(), ["item"])
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(count, item))).item AS items"),
            expr("bit_xor(shiftleft(1L, pmod(hash(item), 64))) AS bits"),
        )
    )


def _jaccard_similarity(left: str, right: str) -> Column:
    intersection_size = size(array_intersect(left, right))
    return (intersection_size / (size(left) + size(right) - intersection_size)).alias(
        "similarity"
    )


def _select_best_match(pairs: DataFrame) -> DataFrame:
    """Return the most similar match for each ``id``, breaking ties by the smallest ``other_id``."""
    return pairs.groupBy("id").agg(
        expr("min_by(other_id, struct(-similarity, other_id)) AS other_id"),
        F.max("similarity").alias("similarity"),
    )
