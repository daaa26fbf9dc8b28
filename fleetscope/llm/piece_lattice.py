"""Segmentation lattices over a SentencePiece vocabulary, with Viterbi and n-best decoding."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from fleetscope.llm.batches import flatten_bytes, sizes_to_offsets

# Scores are summed as fixed-point integers so that equally good paths tie exactly.
SCORE_UNIT = 2**-20

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0
_UNREACHABLE_SCORE = -(2**61)
_CODE_POINT_BITS = 21
_SENTINEL_CODE_POINT = 2**_CODE_POINT_BITS - 1


class Vocabulary:
    """A vocabulary of ``{text: (id, log probability)}`` pieces, with plain spaces instead of the space marker.

    An out-of-vocabulary character falls back to its UTF-8 bytes given 256 ``byte_ids``, otherwise to ``unknown_id``.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int] = (),
        unknown_id: int = 0,
        leading_space: bool = True,
    ):
        self.pieces = {
            text: ((piece_id,), round(score / SCORE_UNIT))
            for text, (piece_id, score) in pieces.items()
        }
        self.byte_ids = tuple(byte_ids)
        self.unknown_id = unknown_id
        self.leading_space = leading_space
        self.unknown_score = min(score for _, score in self.pieces.values()) - round(
            _UNKNOWN_PENALTY / SCORE_UNIT
        )
        # Index every suffix of every piece so that a backward scan can stop early.
        self._endings = {
            text[start:]: () for text in pieces for start in range(len(text))
        } | self.pieces

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load the vocabulary from a ``.model`` file on the submitting machine.

        A unigram model provides log probabilities. A BPE model provides only its merge order, which is
        converted to log probabilities using Zipf's law. The best path is then a valid encoding that the
        model's own decoder can decode, but it may differ from the one produced by applying the merges.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = model.get_score(piece_ids)
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
            scores = [
                -math.log(rank * harmonic) for rank in range(1, len(piece_ids) + 1)
            ]
        texts = [
            text.replace(_SPACE_MARKER, " ") for text in model.id_to_piece(piece_ids)
        ]
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        leading_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)
        pieces = dict(zip(texts, zip(piece_ids, scores)))
        return cls(
            pieces,
            byte_ids if model.is_byte(byte_ids[0]) else (),
            model.unk_id(),
            leading_space,
        )

    def edges_into(self, text: str, end: int) -> list[tuple[int, tuple[int, ...], int]]:
        """Return ``(start, ids, score)`` for every piece of the text that ends at ``end``."""
        suffixes, last_char = self._endings, text[end - 1]
        edges = [(end - 1, *(suffixes.get(last_char) or self._fallback(last_char)))]
        for start in range(end - 2, -1, -1):
            piece = suffixes.get(text[start:end])
            if piece is None:
                break
            if piece:
                edges.append((start, *piece))
        return edges

    def _fallback(self, character: str) -> tuple[tuple[int, ...], int]:
        ids = (
            tuple(self.byte_ids[byte] for byte in character.encode())
            if self.byte_ids
            else (self.unknown_id,)
        )
        return ids, self.unknown_score

    def forward_scores(self, text: str) -> array:
        """Return the Viterbi score of every prefix of a text."""
        best = array("q", [0])
        for end in range(1, len(text) + 1):
            best.append(
                max(
                    [
                        best[start] + score
                        for start, _, score in self.edges_into(text, end)
                    ]
                )
            )
        return best

    def best_paths(
        self, texts: Sequence[str], num_paths: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the top ``num_paths`` paths through the concatenated lattices of non-empty texts as ``(score, ids per text)``.

        Runs A* backward from the end. A position's forward score is an exact heuristic for the rest of
        the path, so the search never takes a suboptimal step and the queue can be truncated to the
        number of paths still to yield.
        """
        forward, score_offset = [], 0
        for text in texts:
            forward.append((score_offset, self.forward_scores(text)))
            score_offset += forward[-1][1][-1]
        tiebreaker = count()
        queue = [(-score_offset, len(texts), 0, next(tiebreaker), 0, None)]
        while queue and num_paths:
            _, text_idx, position, _, suffix_score, path_node = queue.pop(0)
            if (text_idx, position) == (0, 0):
                path = [[] for _ in texts]
                while path_node:
                    text_idx, ids, path_node = path_node
                    path[text_idx] += ids
                num_paths -= 1
                yield suffix_score, path
                continue
            if position == 0:
                text_idx, position = text_idx - 1, len(texts[text_idx - 1])
            score_offset, prefix_scores = forward[text_idx]
            for start, ids, score in self.edges_into(texts[text_idx], position):
                estimate = score_offset + prefix_scores[start] + score + suffix_score
                queue.append(
                    (
                        -estimate,
                        text_idx,
                        start,
                        next(tiebreaker),
                        score + suffix_score,
                        (text_idx, ids, path_node),
                    )
                )
            queue = sorted(queue)[:num_paths]


class BatchViterbi:
    """Vectorised Viterbi forward pass over a batch of short texts, advancing all of them one position at a time."""

    # The first two trie nodes are reserved for "no piece" and for out-of-vocabulary characters.
    _NO_PIECE, _FALLBACK = 0, 1

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._longest = max(map(len, vocabulary.pieces))
        nodes = {-1: self._FALLBACK}
        pieces = {self._FALLBACK: (vocabulary.unknown_id, vocabulary.unknown_score)}
        for text, ((piece_id,), score) in vocabulary.pieces.items():
            node = self._NO_PIECE
            for character in reversed(text):
                node = nodes.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(nodes) + 1
                )
            pieces[node] = piece_id, score
        self._steps = pd.Index(list(nodes))
        self._ids = np.zeros(len(nodes) + 1, np.int32)
        self._scores = np.full(len(nodes) + 1, _UNREACHABLE_SCORE)
        self._ids[list(pieces)], self._scores[list(pieces)] = zip(*pieces.values())

    def __call__(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the best path's ``ids``, ``score`` and ``lead`` (margin over the second best) for each non-empty text."""
        data, offsets = flatten_bytes(texts)
        character_starts = np.flatnonzero(data >> 6 != 0b10)
        text_offsets = np.searchsorted(character_starts, offsets)
        # A lattice position is either the end of a character or the start sentinel inserted before each text.
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        edges = self._edges(
            np.insert(code_points, text_offsets[:-1], _SENTINEL_CODE_POINT)
        )
        starts = text_offsets[:-1] + np.arange(len(texts))
        lengths = np.diff(text_offsets)
        best, second_best, last_piece_len = self._forward(edges, starts, lengths)

        path_nodes = np.zeros(len(edges), np.int32)
        positions = starts + lengths
        while len(positions := positions[last_piece_len[positions] > 0]):
            path_nodes[positions] = edges[positions, last_piece_len[positions] - 1]
            positions = positions - last_piece_len[positions]
        path_nodes = np.delete(path_nodes, starts)
        is_byte_fallback = (path_nodes == self._FALLBACK) & (len(self._byte_ids) > 0)
        byte_widths = np.diff(character_starts, append=len(data))
        token_counts = np.where(
            is_byte_fallback, byte_widths, path_nodes != self._NO_PIECE
        )
        ids = np.repeat(self._ids[path_nodes], token_counts)
        ids[np.repeat(is_byte_fallback, token_counts)] = self._byte_ids[
            data[np.repeat(is_byte_fallback, byte_widths)]
        ]
        paths = pa.ListArray.from_arrays(
            sizes_to_offsets(token_counts)[text_offsets], ids
        )
        ends = starts + lengths
        return pa.record_batch(
            {"ids": paths, "score": best[ends], "lead": best[ends] - second_best[ends]}
        )

    def _edges(self, code_points: np.ndarray) -> np.ndarray:
        """Return the trie node of each substring, indexed by ``[end position, length - 1]``."""
        edges = np.zeros((len(code_points), self._longest), np.int32)
        ends = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for depth in range(self._longest):
            nodes = (
                self._steps.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[ends - depth]
                )
                + 1
            )
            ends, nodes = ends[nodes > 0], nodes[nodes > 0]
            edges[ends, depth] = nodes
        edges[self._scores[edges[:, 0]] == _UNREACHABLE_SCORE, 0] = self._FALLBACK
        return edges

    def _forward(
        self, edges: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return, per position, the best and second-best scores and the length of the best path's last piece."""
        best, second_best, last_piece_len = (
            np.full(len(edges), initial) for initial in (0, _UNREACHABLE_SCORE, 0)
        )
        for offset in range(1, lengths.max(initial=0) + 1):
            starts = starts[lengths >= offset]
            lengths = lengths[lengths >= offset]
            positions = starts + offset
            rows = np.arange(len(starts))
            max_piece_len = min(offset, self._longest)
            scores = self._scores[edges[positions, :max_piece_len]]
            totals = best[positions[:, None] - np.arange(1, max_piece_len + 1)] + scores
            best_idx = totals.argmax(axis=1)
            best[positions], last_piece_len[positions] = (
                totals[rows, best_idx],
                best_idx + 1,
            )
            totals[rows, best_idx] = (
                second_best[positions - best_idx - 1] + scores[rows, best_idx]
            )
            second_best[positions] = totals.max(axis=1)
        return best, second_best, last_piece_len
