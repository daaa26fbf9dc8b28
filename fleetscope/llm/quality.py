"""Assess text quality using count-based heuristics and line-level boilerplate detection.

Lines are labelled as a sequence, so a short heading between paragraphs counts as content while the
same words inside a menu do not. Each text is assessed in the task that reads it, with no shuffle.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)
from fleetscope.llm.fitting import sample_per_class
from fleetscope.llm.line_crf import LineModel

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The *_share features are square-root transformed to better separate small values from zero.
FEATURES = (
    "log_words",
    "log_word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "repeat_share",
    "starts_upper",
    "ends_sentence",
    "is_duplicate",
)

_SPACE, _CONTINUATION, _LETTER, _UPPER, _DIGIT, _SYMBOL, _PUNCTUATION = _KINDS = range(
    7
)
_BYTE_CLASS_TABLE = np.full(256, _PUNCTUATION, np.uint8)
_BYTE_CLASS_TABLE[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASS_TABLE[list(b"#*$%&|<>")] = _SYMBOL
_BYTE_CLASS_TABLE[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASS_TABLE[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_CLASS_TABLE[ord("a") : ord("z") + 1] = _BYTE_CLASS_TABLE[0xC0:] = _LETTER
_BYTE_CLASS_TABLE[0x80:0xC0] = _CONTINUATION

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_TYPE = pa.struct(
    dict.fromkeys(_COUNT_FIELDS, pa.int64())
    | {
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "content_share": pa.float64(),
        "boilerplate_lines": pa.list_(pa.int32()),
    }
)


def assess_quality(
    docs: DataFrame,
    model: LineModel,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_content_share: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``quality`` struct with the fields below. Words are split on ASCII whitespace, lines on line feeds.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has fewer than ``min_words`` words, or over ``max_repeat_percent`` are repeated.
    - ``boilerplate_lines``: zero-based line numbers of the non-blank lines the model labels as boilerplate.
    - ``content_share``: fraction of word characters in non-boilerplate lines.
    - ``kept``: the base rules pass and ``content_share`` is at least ``min_content_share``.

    Rows are assessed independently. A null or empty text has all counts at 0 and is not kept.
    """

    def assess_batch(texts: pa.Array) -> pa.Array:
        stats = _LineStats(texts)
        emission_scores = model.evidence(stats.features()).tolist()
        labels = [
            label
            for start, end in pairwise(stats.firsts)
            for label in model.viterbi(emission_scores[start:end])
        ]
        is_content = np.array(labels, bool)
        counts = [
            stats.words,
            stats.word_chars,
            stats.kinds[:, _SYMBOL],
            stats.is_duplicate,
            stats.repeat_words,
        ]
        totals = [stats.by_text(count) for count in counts]

        base_failed = stats.fail_base_rules(min_words, max_repeat_percent)
        content_share = stats.by_text(stats.word_chars * is_content) / np.maximum(
            stats.by_text(stats.word_chars), 1
        )
        boilerplate = pa.ListArray.from_arrays(
            sizes_to_offsets(~is_content)[stats.firsts], stats.numbers[~is_content]
        )
        keep_mask = ~base_failed & (content_share >= min_content_share)
        return pa.StructArray.from_arrays(
            [*totals, base_failed, keep_mask, content_share, boilerplate],
            type=_QUALITY_TYPE,
        )

    return docs.withColumn(
        "quality",
        make_text_udf(assess_batch, _QUALITY_TYPE)(sanitize_text(text_column)),
    )


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    examples_per_class: int = 2_000,
    lines_per_example: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LineModel:
    """Train a line model from document-level labels (1 is good). For line-level labels, use ``LineModel.fit``.

    Samples up to ``examples_per_class`` documents per label and takes ``lines_per_example`` consecutive
    lines from each. Lines of good documents are labelled content unless they duplicate an earlier line;
    all others are labelled boilerplate. Examples are concatenated in random pairs so the model sees
    label transitions. Documents that fail the base rules are excluded, as their lines may look like
    those of good documents. If either class has no examples, the model labels every line as content.
    """
    sample_df = sample_per_class(
        docs, labels, label_column, examples_per_class, id_column, text_column
    )
    examples = sample_df.mapInArrow(
        partial(_sample_line_features, size=lines_per_example),
        "label int, features binary",
    ).collect()
    if len({label for label, _ in examples}) < 2:
        return LineModel((0.0,) * len(FEATURES))

    sequences = []
    for label, feature_bytes in sorted(
        examples, key=lambda row: (zlib.crc32(row.features), row.label)
    ):
        features = np.frombuffer(feature_bytes).reshape(-1, len(FEATURES))
        sequences.append(
            (features, label * (features[:, FEATURES.index("is_duplicate")] == 0))
        )
    pairs = (sequences[start : start + 2] for start in range(0, len(sequences), 2))
    return LineModel.fit(
        [tuple(np.concatenate(column) for column in zip(*pair)) for pair in pairs]
    )


def _sample_line_features(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield features for ``size`` consecutive lines, at a hash-based offset, of each text that passes the base rules."""
    for batch_slice in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        stats = _LineStats(batch_slice["text"])
        examples = []
        for features in np.split(stats.features(), stats.firsts[1:-1]):
            start = zlib.crc32(features.tobytes()) % max(len(features) - size + 1, 1)
            examples.append(features[start : start + size].tobytes())
        yield pa.record_batch(
            {"label": batch_slice["label"], "features": examples}
        ).filter(~stats.fail_base_rules())


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class _LineStats:
    """Statistics for each non-blank line in a batch of texts. The lines of text n start at ``firsts[n]``."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], ord("\n"))
        line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        first_lines = np.searchsorted(line_offsets, offsets + np.arange(len(offsets)))
        line_to_text = sizes_to_parent_indices(np.diff(first_lines))

        byte_classes = _BYTE_CLASS_TABLE.take(data)
        in_word = byte_classes != _SPACE
        word_starts, word_ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        first_words = np.searchsorted(word_starts, line_offsets)
        nonblank_lines = np.flatnonzero(np.diff(first_words))
        first_word = first_words[nonblank_lines]
        end_word = first_words[nonblank_lines + 1]

        self.firsts = np.searchsorted(nonblank_lines, first_lines)
        self.numbers = (
            nonblank_lines - first_lines[line_to_text[nonblank_lines]]
        ).astype(np.int32)
        self.words = end_word - first_word
        # Most bytes are letters or spaces, so only the other byte classes are counted.
        rare_indices = np.flatnonzero(in_word & (byte_classes != _LETTER))
        bins = (
            sizes_to_parent_indices(
                np.diff(np.searchsorted(rare_indices, line_offsets))
            )
            * len(_KINDS)
            + byte_classes[rare_indices]
        )
        self.kinds = np.bincount(
            bins, minlength=len(line_to_text) * len(_KINDS)
        ).reshape(-1, len(_KINDS))[nonblank_lines]
        word_offsets = sizes_to_offsets(word_ends - word_starts)
        self.word_chars = (
            word_offsets[end_word]
            - word_offsets[first_word]
            - self.kinds[:, _CONTINUATION]
        )
        self._starts_upper = byte_classes[word_starts[first_word]] == _UPPER
        self._ends_sentence = np.isin(data[word_ends[end_word - 1] - 1], list(b'.?!"'))

        line_codes = _factorize(
            line_to_text << 32 | _factorize(unflatten_bytes(data, line_offsets))
        )
        self.is_duplicate = (
            np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
        )[nonblank_lines]
        word_codes = _factorize(unflatten_bytes(data[in_word], word_offsets))
        cumulative_repeats = sizes_to_offsets(
            _repeated_trigram_mask(
                word_codes, np.repeat(line_to_text, np.diff(first_words))
            )
        )
        self.repeat_words = (
            cumulative_repeats[end_word] - cumulative_repeats[first_word]
        )

    def by_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line counts for each text."""
        return np.diff(sizes_to_offsets(counts)[self.firsts])

    def fail_base_rules(
        self, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT
    ) -> np.ndarray:
        """Return a mask of the texts that are too short or too repetitive."""
        word_counts = self.by_text(self.words)
        return (word_counts < min_words) | (
            100 * self.by_text(self.repeat_words) > max_repeat_percent * word_counts
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``FEATURES`` order."""
        shares = (
            self.kinds[:, [_UPPER, _DIGIT, _SYMBOL, _PUNCTUATION]]
            / self.word_chars[:, None]
        )
        log_lengths = np.log(self.words), np.log(self.word_chars / self.words)
        flags = self._starts_upper, self._ends_sentence, self.is_duplicate
        return np.column_stack(
            [
                *log_lengths,
                np.sqrt(shares),
                np.sqrt(self.repeat_words / self.words),
                *flags,
            ]
        )


def _repeated_trigram_mask(
    word_codes: np.ndarray, word_to_text: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(word_to_text[:-2] == word_to_text[2:])
    prefixes = word_to_text[starts]
    for offset in range(3):
        # Prune unique prefixes, as they cannot extend to a repeated trigram.
        prefixes = _factorize(prefixes << 32 | word_codes[starts + offset])
        is_repeated = np.bincount(prefixes)[prefixes] > 1
        starts = starts[is_repeated]
        prefixes = prefixes[is_repeated]
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
