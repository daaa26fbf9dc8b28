"""Detect training documents that contain benchmark passages, even with some words substituted.

A *seed* hashes the words at the 1 positions of a mask and ignores those at the 0 positions. The masks
are chosen so that at least one seed avoids all substituted words, wherever they fall in a window.
Documents emit only the seeds that pass a Bloom filter of the benchmark, each with its context words.
These are joined to the benchmark's seeds and verified there, so no text is shuffled and the
benchmark can be any size.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    least,
    length,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fleetscope.functions.columns import materialize_column
from fleetscope.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    iter_text_slices,
    sanitize_text,
)
from fleetscope.llm.tables import document_key, materialize_table, unique_column_name
from fleetscope.llm.words import WordSplitter
from fleetscope.operators.joins import broadcast_if_small

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOOM_NUM_HASHES = 3
_BLOOM_BITS_PER_SEED = 128
_MAX_BLOOM_BITS = 1 << 28
# Padding for positions outside a text. Word hashes are odd, so these never match the other side of the join.
_NO_ITEM_WORD, _NO_DOCUMENT_WORD = 0, 2
# The only columns of a benchmark seed that verification reads. Seeds with equal values share one index entry.
_INDEX_ENTRY_COLUMNS = ["seed", "expected", "needed"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings: an overlap is a ``window`` of aligned words with at most ``substitutions`` mismatches.

    Masks that could miss such a window are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32 or any(
            len(mask) > self.window for mask in self.masks
        ):
            raise ValueError(
                "A window of up to 32 words must hold every mask, and more than its substitutions."
            )
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"No mask finds a window whose words {substituted} are replaced."
                )

    @property
    def margin(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``overlaps`` with the ``(item_id, text)`` rows of ``benchmark``.

    Each overlap describes one document-item alignment: the item and the document's word range
    ``[start, end)``, from the first matching word to the last. Case and punctuation are ignored. Positions
    past the end of a text count as substitutions; an item too short for that must match in full, and one
    shorter than every mask cannot be detected. A passage shared by several items is reported for each.
    Null and empty texts have no overlaps. All rows are preserved, including duplicates.
    """
    key_column = unique_column_name(docs, "key")
    overlaps_column = unique_column_name(docs, "found")
    seeds = seeds or SpacedSeeds()
    postings = materialize_table(
        _build_benchmark_postings(benchmark, seeds), "benchmark-members"
    )
    overlaps = _compute_overlaps(
        _find_verified_hits(docs, postings, seeds, id_column, text_column),
        postings,
        seeds,
    )
    sorted_overlaps = sort_array(collect_list(struct("start", "end", "item_id")))
    doc_overlaps = materialize_table(
        overlaps.groupBy("owner")
        .agg(sorted_overlaps)
        .toDF(key_column, overlaps_column),
        "overlaps",
    )
    keyed = docs.withColumn(key_column, document_key(id_column, text_column))
    new_columns = {
        "contaminated": isnotnull(overlaps_column),
        "overlaps": coalesce(overlaps_column, array()),
    }
    return (
        keyed.join(broadcast_if_small(doc_overlaps), key_column, "left")
        .withColumns(new_columns)
        .drop(key_column, overlaps_column)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_contamination`` would not flag, unchanged."""
    key_column = unique_column_name(docs, "key")
    seeds = seeds or SpacedSeeds()
    verified_hits = _find_verified_hits(
        docs, _build_benchmark_postings(benchmark, seeds), seeds, id_column, text_column
    )
    contaminated_keys = broadcast_if_small(
        materialize_table(
            verified_hits.select("owner").distinct().toDF(key_column), "leaks"
        )
    )
    return (
        docs.withColumn(key_column, document_key(id_column, text_column))
        .join(contaminated_keys, key_column, "left_anti")
        .drop(key_column)
    )


def _build_benchmark_postings(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one posting per benchmark seed: its index entry and its source ``item`` as ``(id, position)``."""
    item_seeds = _extract_seeds(
        benchmark, col("item_id"), "text", seeds, _NO_ITEM_WORD, None
    )
    min_matches = least("words", lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    item = struct(col("owner").alias("id"), "position").alias("item")
    return item_seeds.select(
        "seed", col("context").alias("expected"), min_matches, item
    )


def _find_verified_hits(
    docs: DataFrame,
    postings: DataFrame,
    seeds: SpacedSeeds,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Join document seeds to the index entries they share a window with; ``bits`` is a bitmask of matching words."""
    index = materialize_table(
        postings.select(*_INDEX_ENTRY_COLUMNS).distinct(), "benchmark-seeds"
    )

    doc_key = document_key(id_column, text_column)
    candidates = _extract_seeds(
        docs, doc_key, text_column, seeds, _NO_DOCUMENT_WORD, _build_bloom_filter(index)
    )
    match_bits = [
        when(col("context")[pos] == col("expected")[pos], 1 << pos)
        .otherwise(0)
        .cast("long")
        for pos in range(seeds.margin + seeds.window)
    ]
    # Without materialize_column, the optimiser inlines every comparison per window, generating code too large to compile.
    compared = candidates.join(broadcast_if_small(index), "seed").withColumn(
        "agreeing", materialize_column(sum(match_bits))
    )

    windows = [
        col("agreeing").bitwiseAND((2**seeds.window - 1) << shift)
        for shift in range(seeds.margin + 1)
    ]
    matched_windows = [
        when(bit_count(window) >= col("needed"), window).otherwise(0)
        for window in windows
    ]
    return compared.withColumn(
        "bits", reduce(lambda acc, x: acc.bitwiseOR(x), matched_windows)
    ).filter("bits != 0")


def _compute_overlaps(
    verified_hits: DataFrame, postings: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return ``(owner, item_id, start, end)`` for each document-item alignment with a verified window."""
    item_hits = verified_hits.join(broadcast_if_small(postings), _INDEX_ENTRY_COLUMNS)
    context_start = col("position") - seeds.margin
    shift = col("position") - col("item.position")
    alignments = item_hits.groupBy("owner", col("item.id").alias("item_id"), shift)
    return alignments.agg(
        F.min(context_start + expr("bit_count((bits & -bits) - 1)")).alias("start"),
        F.max(context_start + length(F.bin("bits"))).alias("end"),
    )


def _extract_seeds(
    df: DataFrame,
    row_key: Column,
    text_column: str,
    seeds: SpacedSeeds,
    filler: int,
    bloom: np.ndarray | None,
) -> DataFrame:
    """Return ``(owner, words, position, seed, context)`` for each text's seeds, filtered by ``bloom`` if given."""
    texts = df.select(row_key.alias("owner"), sanitize_text(text_column).alias("text"))
    seed_schema = StructType.fromDDL(
        "words long, position long, seed long, context array<int>"
    )
    emit_seeds = partial(_iter_seed_batches, seeds=seeds, filler=filler, bloom=bloom)
    return texts.mapInArrow(
        emit_seeds, StructType([texts.schema["owner"], *seed_schema])
    )


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


def _iter_seed_batches(
    batches: Iterator[pa.RecordBatch],
    seeds: SpacedSeeds,
    filler: int,
    bloom: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    splitter = WordSplitter()
    context_offsets = np.arange(-seeds.margin, seeds.window)
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        texts = [splitter.spaced(text).split() for text in chunk["text"].to_pylist()]
        word_counts = np.array([len(words) for words in texts])
        parent_indices = sizes_to_parent_indices(word_counts)
        # Flatten the word hashes of all texts into one array, with a window of padding around each text.
        starts = sizes_to_offsets(word_counts + seeds.window) + seeds.window
        words = np.full(starts[-1], filler, np.uint64)
        word_hashes = np.fromiter(
            map(zlib.crc32, chain.from_iterable(texts)), np.uint64, len(parent_indices)
        )
        words[np.arange(len(parent_indices)) + (parent_indices + 1) * seeds.window] = (
            word_hashes | 1
        )

        for mask in seeds.masks:
            seed_hashes = np.full(len(words) - seeds.window, int(mask, 2), np.uint64)
            for offset in _mask_positions(mask):
                seed_hashes += words[offset : offset + len(seed_hashes)]
                seed_hashes *= _HASH_MULTIPLIER
            positions = (
                np.arange(len(seed_hashes))
                if bloom is None
                else _bloom_candidate_indices(seed_hashes, bloom)
            )
            row_idx = np.maximum(np.searchsorted(starts, positions, "right") - 1, 0)
            in_bounds = (positions >= starts[row_idx]) & (
                positions + len(mask) <= starts[row_idx] + word_counts[row_idx]
            )
            positions = positions[in_bounds]
            row_idx = row_idx[in_bounds]
            context = (
                words[positions[:, None] + context_offsets].astype(np.int32).ravel()
            )
            yield pa.record_batch(
                {
                    "owner": chunk["owner"].take(row_idx),
                    "words": word_counts[row_idx],
                    "position": positions - starts[row_idx],
                    "seed": seed_hashes[positions].view(np.int64),
                    "context": pa.ListArray.from_arrays(
                        np.arange(len(positions) + 1) * len(context_offsets), context
                    ),
                }
            )


def _bloom_probe(
    hashes: np.ndarray, probe: int, filter_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter byte index and bit mask of each hash for the given probe."""
    mixed = (hashes ^ (hashes >> (29 + probe))) * _HASH_MULTIPLIER if probe else hashes
    bit_idx = (mixed >> (62 - filter_bytes.bit_length())).view(np.int64)
    return bit_idx >> 3, np.uint8(1) << (bit_idx.astype(np.uint8) & 7)


def _bloom_candidate_indices(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for probe in range(_BLOOM_NUM_HASHES):
        byte_idx, bit_mask = _bloom_probe(hashes, probe, len(bloom))
        hits = np.flatnonzero(bloom.take(byte_idx) & bit_mask != 0)
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _build_bloom_filter(index: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds, capped at 32 MB. Saturation only sends more seeds to the join."""
    num_bytes = (
        min(
            1 << (max(index.count(), 1) * _BLOOM_BITS_PER_SEED).bit_length(),
            _MAX_BLOOM_BITS,
        )
        // 8
    )

    def iter_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(_BLOOM_NUM_HASHES):
                byte_idx, bit_mask = _bloom_probe(
                    batch["seed"].to_numpy().view(np.uint64), probe, num_bytes
                )
                yield pa.record_batch(
                    {
                        "word": byte_idx >> 3,
                        "bits": bit_mask.astype(np.int64) << 8 * (byte_idx & 7),
                    }
                )

    bloom_words = (
        index.select("seed")
        .mapInArrow(iter_bit_masks, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    word_indices, bits = (column.to_numpy() for column in bloom_words.toArrow().columns)
    bloom = np.zeros(num_bytes // 8, "<i8")
    bloom[word_indices] = bits
    return bloom.view(np.uint8)
