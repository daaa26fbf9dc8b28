"""Encode text to SentencePiece token ids with n-best segmentations, and decode ids back to text.

A text's lattice splits into independent *chunks* wherever no piece spans two adjacent characters,
which is about once per word. The forward Viterbi pass runs once per distinct chunk in a batch. The
n-best paths can differ from the best path only in the n - 1 chunks with the smallest score margin, so
the backward A* search is limited to those. Both optimisations are exact. No shuffle is required.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    get,
    make_valid_utf8,
    reverse,
    size,
)

from fleetscope.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    make_text_udf,
    sanitize_text,
)
from fleetscope.llm.piece_lattice import SCORE_UNIT, BatchViterbi, Vocabulary

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    {"position": pa.int32(), "replaced": pa.int32(), "ids": _TOKEN_IDS_TYPE}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": _TOKEN_IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)


def default_model_path() -> str:
    """Return the SentencePiece model path under the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add an ``encoding`` struct with the best segmentation's ``ids``, log probability ``score`` and ``alternatives``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, best first. Each has a score
    and a list of edits against the best ids; ``get_segmentation_ids`` applies them. Ties are broken
    deterministically. Texts are not normalised, and control strings are treated as ordinary text.
    ``round_trip`` is true if the ids decode to the original text, which must hold with byte fallback.
    Rows are encoded independently; a null or empty text has no ids.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    return docs.withColumn(
        "encoding",
        make_text_udf(_Encoder(vocabulary, n_best), _ENCODING_TYPE)(
            sanitize_text(text_column)
        ),
    )


def get_segmentation_ids(encoding: Column, rank: int) -> Column:
    """Return the token ids of the segmentation at ``rank`` (0 is the best), or null if there is none."""
    if rank == 0:
        return encoding["ids"]

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["position"] + edit["replaced"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["position"]), edit["ids"], suffix)

    return aggregate(
        reverse(get(encoding["alternatives"], rank - 1)["edits"]),
        encoding["ids"],
        apply_edit,
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string. Null, control and out-of-range ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return make_valid_utf8(decode_batch(ids).cast("string"))


class _Decoder:
    """Decodes batches of token id lists to raw text bytes."""

    def __init__(self, vocabulary: Vocabulary):
        bytes_by_id = {
            token_id: piece.encode()
            for piece, ((token_id,), _) in vocabulary.pieces.items()
        }
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        bytes_by_id[vocabulary.unknown_id] = " \N{DOUBLE QUESTION MARK} ".encode()
        self._nothing = max(bytes_by_id) + 1
        self._leading_space = vocabulary.leading_space
        self._texts = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self._nothing + 1)],
            pa.large_binary(),
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._nothing).to_numpy()
        data, offsets = flatten_bytes(
            self._texts.take(
                np.where((ids < 0) | (ids > self._nothing), self._nothing, ids)
            )
        )
        texts = unflatten_bytes(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        ).cast(pa.binary())
        if self._leading_space:
            return pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return texts


class _Encoder:
    """Encodes batches of texts."""

    def __init__(self, vocabulary: Vocabulary, n_best: int):
        self._vocabulary = vocabulary
        self._n_best = n_best
        self._viterbi = BatchViterbi(vocabulary)
        self._decoder = _Decoder(vocabulary)
        # Lookup table of byte pairs that allow a chunk boundary: never inside a piece or a UTF-8 character.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece in map(str.encode, vocabulary.pieces):
            for pair in zip(piece, piece[1:]):
                self._may_cut[pair] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        original_bytes = texts.cast(pa.binary())
        if self._vocabulary.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_offsets = np.searchsorted(boundaries, offsets)

        dict_encoded = unflatten_bytes(data, boundaries).dictionary_encode()
        unique_chunks = dict_encoded.dictionary.cast(pa.string())
        codes = dict_encoded.indices.to_numpy()
        results = self._viterbi(unique_chunks)
        paths = results["ids"].take(codes)
        scores = results["score"].to_numpy()
        margins = results["lead"].to_numpy()[codes]
        token_offsets = paths.offsets.to_numpy()
        ids = paths.values.to_numpy()
        text_scores = np.diff(sizes_to_offsets(scores[codes])[chunk_offsets])

        alternatives = []
        for first_chunk, end_chunk, text_score in zip(
            chunk_offsets, chunk_offsets[1:], text_scores.tolist()
        ):
            candidates = first_chunk + _smallest_k_indices(
                margins[first_chunk:end_chunk], self._n_best - 1
            )
            chunks = [
                (
                    unique_chunks[code].as_py(),
                    int(start - token_offsets[first_chunk]),
                    ids[start:stop].tolist(),
                )
                for code, start, stop in zip(
                    codes[candidates],
                    token_offsets[candidates],
                    token_offsets[candidates + 1],
                )
            ]
            alternatives.append(
                self._alternatives(
                    chunks, text_score - int(scores[codes[candidates]].sum())
                )
            )
        best_ids = pa.ListArray.from_arrays(token_offsets[chunk_offsets], ids)
        round_trip = pc.equal(self._decoder(best_ids), original_bytes)
        return pa.StructArray.from_arrays(
            [
                best_ids,
                text_scores * SCORE_UNIT,
                pa.array(alternatives, _ALTERNATIVES_TYPE),
                round_trip,
            ],
            type=_ENCODING_TYPE,
        )

    def _alternatives(
        self, chunks: list[tuple[str, int, list[int]]], other_chunks_score: int
    ) -> list[tuple]:
        """Return a text's next-best segmentations, given its lowest-margin chunks as ``(text, position, best ids)``."""
        alternatives = []
        for score, path in self._vocabulary.best_paths(
            [text for text, _, _ in chunks], self._n_best
        ):
            edits = [
                (position, len(best_ids), ids)
                for (_, position, best_ids), ids in zip(chunks, path)
                if ids != best_ids
            ]
            if edits:
                alternatives.append(((other_chunks_score + score) * SCORE_UNIT, edits))
        return alternatives[: self._n_best - 1]


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if not 0 < k < len(values):
        return np.arange(min(k, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
