"""Per-task operations on sorted suffix runs for the distributed suffix sort.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer position, where the following bytes have the lowest hash. Equal windows have their anchors
at the same offset, and the suffixes starting there share a prefix of a minimum length, the *core*.
Adjacent windows usually share an anchor. Sorting only the anchored suffixes, each with its left
context, therefore finds every duplicate window using about one suffix per forty bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from fleetscope.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    find_run_starts,
)

# A suffix represents the windows that start between ``nearest`` and ``farthest`` bytes before it.
# If ``spread`` is set, it represents one window and is partitioned by that whole window instead of its core.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i4"),
        ("position", "i4"),
        ("nearest", "i2"),
        ("farthest", "i2"),
        ("spread", "?"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("doc", "i8"), ("variant", "i4"), ("start", "i4"), ("end", "i4")]
)

_WINDOWS_PER_BATCH = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixRun(NamedTuple):
    """Parallel arrays with one row per suffix. Bytes outside all of a suffix's windows are zeroed."""

    text: np.ndarray  # suffix bytes, truncated to the window length
    before: np.ndarray  # left context: the preceding bytes in reverse order
    place: np.ndarray
    shared: (
        np.ndarray
    )  # in a sorted run, the longest common prefix (LCP) length with the previous suffix

    def subset(self, indices: np.ndarray) -> SuffixRun:
        """Select rows of a sorted run by ascending index, deriving their LCP lengths without comparing text."""
        lcp = self.shared[:0]
        if len(indices):
            lcp = np.minimum.reduceat(
                self.shared[: indices[-1] + 1], np.concatenate([[0], indices[:-1] + 1])
            )
        return SuffixRun(
            self.text[indices], self.before[indices], self.place[indices], lcp
        )

    def routes(self) -> np.ndarray:
        """Return partitioning hashes, which are equal for suffixes that may share a window."""
        hashes = hash_rows(self.text[:, : core_length(self.text.shape[1])])
        hashes[self.place["spread"]] = hash_rows(self.text[self.place["spread"]])
        return hashes


def core_length(window: int) -> int:
    """Return the number of window bytes guaranteed to lie at or after the anchor."""
    return max(1, window // 5)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a non-negative hash for each row of a byte matrix."""
    hashes = rows @ np.cumprod(np.full(rows.shape[1], _HASH_MULTIPLIER))
    return (((hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER) >> 8).astype(np.int64)


def iter_anchored_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    variants: np.ndarray,
    window: int,
    hot_cores: np.ndarray,
) -> Iterator[SuffixRun]:
    """Yield bounded batches of unsorted suffixes that represent every window in the input texts.

    A window whose core hash is in ``hot_cores`` gets its own suffix. ``hot_cores`` must be sorted.
    """
    core_len = core_length(window)
    max_lookback = window - core_len
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        num_windows = min(_WINDOWS_PER_BATCH, len(data) - window + 1 - start)
        padded = np.pad(
            data[start : start + num_windows + window - 1], (max_lookback, window + 8)
        )
        windows = sliding_window_view(padded[max_lookback:], window)
        anchors = _find_minimizer_positions(
            padded[max_lookback:], num_windows, core_len, max_lookback
        )

        # Also split window groups at document starts and where windows begin to cross a document boundary.
        boundaries = (
            offsets[
                slice(*np.searchsorted(offsets, [start, start + num_windows + window]))
            ]
            - start
        )
        boundaries = np.concatenate([boundaries, boundaries - window + 1])
        group_starts = np.union1d(
            find_run_starts(anchors),
            boundaries[(boundaries >= 0) & (boundaries < num_windows)],
        )
        group_sizes = np.diff(group_starts, append=num_windows)
        positions = anchors[group_starts]
        is_spread = np.zeros(len(group_starts), bool)
        if len(hot_cores):
            core_hashes = hash_rows(windows[positions, :core_len])
            is_hot = np.repeat(
                hot_cores.take(np.searchsorted(hot_cores, core_hashes), mode="clip")
                == core_hashes,
                group_sizes,
            )
            group_starts = np.union1d(group_starts, np.flatnonzero(is_hot))
            group_sizes = np.diff(group_starts, append=num_windows)
            is_spread = is_hot[group_starts]
            positions = np.where(is_spread, group_starts, anchors[group_starts])

        doc_idx = np.searchsorted(offsets, start + group_starts, "right") - 1
        columns = (
            doc_ids[doc_idx],
            variants[doc_idx],
            start + positions - offsets[doc_idx],
            positions - group_starts - group_sizes + 1,
            positions - group_starts,
            is_spread,
        )
        in_bounds = start + group_starts + window <= offsets[doc_idx + 1]
        locations = _to_structured_array(columns, LOCATION_DTYPE)[in_bounds]
        positions = positions[in_bounds]
        text = windows[positions] * _prefix_mask(window - locations["nearest"], window)
        left_context = sliding_window_view(padded, max_lookback)[
            positions, ::-1
        ] * _prefix_mask(locations["farthest"], max_lookback)
        yield SuffixRun(
            text, left_context, locations, np.zeros(len(positions), np.int16)
        )


def _find_minimizer_positions(
    data: np.ndarray, num_windows: int, core_len: int, max_offset: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position among the first ``max_offset + 1`` positions of each window."""
    ngrams = np.ndarray(num_windows + max_offset, "<u8", data, strides=1) << np.uint64(
        8 * max(0, 8 - core_len)
    )
    minimizers = ((ngrams * _HASH_MULTIPLIER) & ~_POSITION_MASK) | np.arange(
        num_windows + max_offset, dtype=np.uint64
    )
    covered = 1
    while covered <= max_offset:
        step = min(covered, max_offset + 1 - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return (minimizers & _POSITION_MASK).view(np.int64)


def _to_structured_array(columns: Sequence[np.ndarray], dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.int16) < lengths[:, None]


def _sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order of byte rows and the LCP array in that order."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel())
    rows = rows[order]
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1).astype(np.int16)


def build_sorted_run(chunks: Sequence[SuffixRun]) -> SuffixRun:
    """Concatenate chunks of unsorted suffixes and sort them into a single run."""
    text, left_context, locations, _ = (
        np.concatenate(column) for column in zip(*chunks)
    )
    order, lcp = _sort_rows(text)
    return SuffixRun(text[order], left_context[order], locations[order], lcp)


def encode_front_coded(run: SuffixRun) -> bytes:
    """Serialize a sorted run for the shuffle, omitting the prefix each suffix shares with the previous one."""
    window = run.text.shape[1]
    max_lookback = run.before.shape[1]
    tails = run.text[
        _prefix_mask(window - run.place["nearest"], window)
        & ~_prefix_mask(run.shared, window)
    ]
    left_context = run.before[:, ::-1][
        _prefix_mask(run.place["farthest"], max_lookback)[:, ::-1]
    ]
    # Transpose the numeric fields: grouping bytes of equal significance improves compression.
    metadata = np.hstack(
        [
            column.view(np.uint8).reshape(len(column), -1)
            for column in (run.place, run.shared)
        ]
    ).T
    header = zstandard.compress(metadata.tobytes())
    return (
        len(header).to_bytes(4)
        + header
        + zstandard.compress(left_context.tobytes() + tails.tobytes())
    )


def _decode_front_coded(
    block: bytes, window: int
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Decode a front-coded block into ``SuffixRun`` columns, returning the suffixes as a list."""
    body_start = 4 + int.from_bytes(block[:4])
    metadata = (
        np.frombuffer(zstandard.decompress(block[4:body_start]), np.uint8)
        .reshape(LOCATION_DTYPE.itemsize + 2, -1)
        .T
    )
    locations = np.frombuffer(metadata[:, :-2].tobytes(), LOCATION_DTYPE)
    lcp = np.frombuffer(metadata[:, -2:].tobytes(), np.int16)
    body = zstandard.decompress(block[body_start:])

    left_context = np.zeros((len(locations), window - core_length(window)), np.uint8)
    offset = int(locations["farthest"].sum())
    left_context[:, ::-1][
        _prefix_mask(locations["farthest"], left_context.shape[1])[:, ::-1]
    ] = np.frombuffer(body, np.uint8, offset)
    suffixes, suffix = [], b""
    for prefix_len, tail_len in zip(
        lcp.tolist(), np.maximum(window - locations["nearest"] - lcp, 0).tolist()
    ):
        suffix = (suffix[:prefix_len] + body[offset : offset + tail_len]).ljust(
            window, b"\0"
        )
        suffixes.append(suffix)
        offset += tail_len
    return suffixes, left_context, locations, lcp


def merge_sorted_runs(blocks: Sequence[bytes], window: int) -> SuffixRun:
    """Decode front-coded sorted runs and merge them into a single sorted run."""
    runs, *columns = zip(*(_decode_front_coded(block, window) for block in blocks))
    left_context, locations, lcp = (np.concatenate(column) for column in columns)
    suffixes = [suffix for run in runs for suffix in run]
    text = np.frombuffer(b"".join(suffixes), np.uint8).reshape(-1, window)
    order, lcp = loser_tree_merge(
        suffixes, text, lcp, np.array([len(run) for run in runs])
    )
    return SuffixRun(text[order], left_context[order], locations[order], lcp)


def loser_tree_merge(
    strings: list[bytes], matrix: np.ndarray, lcp: np.ndarray, run_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated sorted runs of equal-length strings and return the sort order and LCP array.

    ``matrix`` holds the same strings as rows. Each tree entry is an offset-value code packed into one
    integer: the number of bytes after the common prefix with the string it last lost to, the first of
    those bytes, and the run index. Entries being compared have lost to the same string, so the smaller
    code wins without a string comparison. Bytes are compared only on a tie, starting after the known
    prefix, and the loser's code is updated with the result.
    """
    width = matrix.shape[1]
    run_bits = max(1, (len(run_sizes) - 1).bit_length())
    num_leaves = 1 << run_bits
    run_mask = (1 << run_bits) - 1
    run_offsets = sizes_to_offsets(np.pad(run_sizes, (0, num_leaves - len(run_sizes))))
    heads = (run_offsets[:-1] - 1).tolist()
    ends = run_offsets[1:].tolist()
    paths = [
        [(num_leaves + run) >> level for level in range(1, run_bits + 1)]
        for run in range(num_leaves)
    ]

    # Each run starts with a sentinel that sorts before all strings and ends with one that sorts after them.
    tail_lengths = width - lcp.astype(np.int64)
    next_bytes = matrix[np.arange(len(matrix)), lcp % width] * (tail_lengths > 0)
    entries = (
        (num_leaves + (tail_lengths << 8 | next_bytes)) << run_bits
        | sizes_to_parent_indices(run_sizes)
    ).tolist()
    end_sentinels = [
        (num_leaves + ((width + 1) << 8) + run) << run_bits | run
        for run in range(num_leaves)
    ]
    losers = [0] * num_leaves
    for run in range(1, num_leaves):
        losers[(num_leaves + run) // (2 * (run & -run))] = run << run_bits | run

    def break_tie(left: int, right: int) -> tuple[int, int]:
        prefix_len = width + 1 - (((left >> run_bits) - num_leaves) >> 8)
        left_tail = int.from_bytes(strings[heads[left & run_mask]][prefix_len:])
        right_tail = int.from_bytes(strings[heads[right & run_mask]][prefix_len:])
        if left_tail > right_tail:
            left, right, left_tail, right_tail = right, left, right_tail, left_tail
        tail_len = ((left_tail ^ right_tail).bit_length() + 7) >> 3
        code = (
            tail_len << 8 | strings[heads[right & run_mask]][-tail_len]
            if tail_len
            else 0
        )
        return left, (num_leaves + code) << run_bits | right & run_mask

    order, winners, winner = [], [], 0
    for _ in range(num_leaves + len(strings)):
        run = winner & run_mask
        row = heads[run]
        order.append(row)
        winners.append(winner)
        heads[run] = row = row + 1
        winner = entries[row] if row < ends[run] else end_sentinels[run]
        for node in paths[run]:
            stored_loser = losers[node]
            if stored_loser ^ winner <= run_mask:
                winner, losers[node] = break_tie(winner, stored_loser)
            elif stored_loser < winner:
                winner, losers[node] = stored_loser, winner
    tail_lengths = (
        (np.array(winners[num_leaves:], np.int64) >> run_bits) - num_leaves
    ) >> 8
    return np.array(order[num_leaves:], np.int64), (width - tail_lengths).astype(
        np.int16
    )


def deduplicate_run(run: SuffixRun) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans covered by duplicate windows in a sorted run and the indices of the rows to retain.

    A window is a duplicate if the run contains an earlier occurrence. A suffix is dropped when all its
    windows are duplicates, since the earlier occurrences represent it in subsequent merges.
    """
    window = run.text.shape[1]
    keep_mask = np.ones(len(run.place), bool)
    candidates = np.flatnonzero(
        np.maximum(run.shared, np.roll(run.shared, -1))
        >= window - run.place["farthest"]
    )
    if not len(candidates):
        return np.empty(0, SPAN_DTYPE), np.flatnonzero(keep_mask)
    _, left_context, locations, lcp = run.subset(candidates)
    nearest = locations["nearest"].copy()
    farthest = locations["farthest"].copy()
    location_ranks = _rank_locations(locations)
    context_order, context_lcp = _sort_rows(left_context)
    context_ranks = np.argsort(context_order)

    duplicate_counts, min_lookbacks, max_lookbacks = (
        np.full(len(candidates), initial, np.int32) for initial in (0, window, 0)
    )
    for lookback in range(left_context.shape[1] + 1):
        # Two windows are equal if they match on ``lookback`` bytes before the anchor and on the remaining bytes.
        members = np.flatnonzero((nearest <= lookback) & (lookback <= farthest))
        group_ids = np.cumsum(lcp < window - lookback)[members] * (len(candidates) + 1)
        group_ids += np.cumsum(context_lcp < lookback)[context_ranks[members]]
        order = np.argsort(group_ids, kind="stable")
        members = members[order]
        starts = find_run_starts(group_ids[order])
        min_ranks = np.repeat(
            np.minimum.reduceat(location_ranks[members], starts),
            np.diff(starts, append=len(members)),
        )
        duplicates = members[location_ranks[members] > min_ranks]
        duplicate_counts[duplicates] += 1
        min_lookbacks[duplicates], max_lookbacks[duplicates] = (
            np.minimum(min_lookbacks[duplicates], lookback),
            lookback,
        )

    keep_mask[candidates[duplicate_counts == farthest - nearest + 1]] = False
    # Every window of a suffix contains its core, so the duplicate windows form one contiguous span.
    columns = (
        locations["doc"],
        locations["variant"],
        locations["position"] - max_lookbacks,
        locations["position"] - min_lookbacks + window,
    )
    return merge_spans(
        _to_structured_array(columns, SPAN_DTYPE)[duplicate_counts > 0]
    ), np.flatnonzero(keep_mask)


def _rank_locations(locations: np.ndarray) -> np.ndarray:
    """Return the dense rank of each location, ordered by document, variant and position."""
    order = np.lexsort((locations["position"], locations["variant"], locations["doc"]))
    starts = find_run_starts(locations[["doc", "variant", "position"]][order])
    ranks = np.empty(len(locations), np.int64)
    ranks[order] = sizes_to_parent_indices(np.diff(starts, append=len(locations)))
    return ranks


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["variant"], spans["doc"]))]
    doc_offsets = (
        sizes_to_parent_indices(
            np.diff(find_run_starts(spans[["doc", "variant"]]), append=len(spans))
        )
        << 32
    )
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    starts = np.flatnonzero(
        np.concatenate(
            [[True], (doc_offsets + spans["start"])[1:] > running_max_end[:-1]]
        )
    )
    merged = spans[starts]
    merged["end"] = np.maximum.reduceat(spans["end"], starts)
    return merged
