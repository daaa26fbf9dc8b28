"""Lexicon-based toxicity scoring, and lexicon training from labelled documents.

Text is normalized by mapping homoglyphs and leetspeak to Latin letters. A single Aho-Corasick
pass then matches all terms and exception phrases. Scoring does not require a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    max_by,
    struct,
)

from fleetscope.llm.batches import sizes_to_parent_indices, make_text_udf, sanitize_text
from fleetscope.llm.fitting import sample_per_class, sigmoid, minimise_with_adam
from fleetscope.llm.tables import materialize_table
from fleetscope.llm.words import WordSplitter

# Cyrillic and Greek letters whose upper- or lowercase form resembles a Latin letter.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сς",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = bytes.maketrans(b"0134578@$", b"oieastbas")

_SPLITTER = WordSplitter(
    b"@$",
    {ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs},
)
_TRAILING_SYMBOLS_PATTERN = re.compile(rb"(?<![@$])[@$]++(?![a-z0-9\x80-\xff])")
_STEM_LENGTHS = range(4, 9)
_MIN_DOC_FREQUENCY = 3
_MIN_LIFT = 3
_UNBOUNDED_LENGTH = 2**31
# L1 regularization selects the terms; L2 regularization keeps the weights finite.
_L1_PENALTY = 0.1
_L2_PENALTY = 0.0001


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms for toxicity scoring. A term is a word or phrase; a trailing ``*`` makes it a prefix match.

    Matches inside one of the ``exceptions`` are ignored, such as "trash" in "trash can". A text's
    score is the sigmoid of ``bias + sum of weights / sqrt(word count + damping)``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    damping: float = 100.0


def normalize_text(text: str) -> str:
    """Return single-space-separated words with homoglyphs and leetspeak decoded. Plain numbers are preserved."""
    spaced = _SPLITTER.spaced(text)
    if spaced.translate(_LEETSPEAK_TABLE) == spaced:
        return b" ".join(spaced.split()).decode()
    words = _TRAILING_SYMBOLS_PATTERN.sub(b" ", spaced).split()
    return b" ".join(
        [word if word.isdigit() else word.translate(_LEETSPEAK_TABLE) for word in words]
    ).decode()


def toxicity_score(lexicon: Lexicon, text_column: str = "text") -> Column:
    """Return the toxicity probability, from 0 to 1. Null or empty text scores the same as text with no matches."""
    matcher = _TermMatcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias
    damping = lexicon.damping

    def score_batch(texts: pa.Array) -> np.ndarray:
        normalized = [normalize_text(text) for text in texts.to_pylist()]
        weight_sums = np.array(
            [
                sum(weights[term] for term, _, _ in matcher.find(text))
                for text in normalized
            ],
            float,
        )
        return sigmoid(
            bias
            + weight_sums
            / np.sqrt(np.array([_count_words(text) for text in normalized]) + damping)
        )

    return make_text_udf(score_batch, pa.float64())(sanitize_text(text_column))


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with each row's ``toxicity_score``, which depends only on its text."""
    return docs.withColumn("score", toxicity_score(lexicon, text_column))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose ``toxicity_score`` is below the threshold, unchanged."""
    return docs.filter(toxicity_score(lexicon, text_column) < threshold)


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    exceptions: Sequence[str] = (),
    examples_per_class: int = 10_000,
    max_terms: int = 3_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Lexicon:
    """Train a lexicon on at most ``examples_per_class`` documents from each class (toxic and clean).

    Candidates are the ``max_terms`` words and stems most strongly associated with the toxic class.
    A bigram containing a candidate is added to ``exceptions`` if it occurs in several clean documents
    and no toxic ones. An L1-regularized logistic regression drops candidates that only co-occur with
    toxic terms, and a second fit weights the rest. If either class is missing, nothing scores as toxic.
    """
    sample = sample_per_class(
        docs, labels, label_column, examples_per_class, id_column, text_column
    )
    normalize_udf = make_text_udf(
        lambda texts: [normalize_text(text) for text in texts.to_pylist()], pa.string()
    )
    sample = materialize_table(
        sample.withColumn("text", normalize_udf("text")), "toxicity-sample"
    )
    num_toxic, num_clean = sample.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    terms = (
        _select_candidate_terms(sample, num_toxic, num_clean, max_terms)
        if num_toxic and num_clean
        else []
    )
    if not terms:
        return Lexicon({}, tuple(exceptions))

    safe_phrases = _find_exception_phrases(
        sample, _TermMatcher(terms, exceptions), max_terms
    )
    bias, weights = _fit_weights(
        sample, _TermMatcher(terms, [*exceptions, *safe_phrases]), len(terms)
    )
    term_weights = {
        term: round(float(weight), 3)
        for term, weight in zip(terms, weights)
        if weight > 0
    }
    matcher = _TermMatcher(list(term_weights), ())
    return Lexicon(
        term_weights,
        (*exceptions, *(phrase for phrase in safe_phrases if matcher.find(phrase))),
        round(bias, 3),
    )


def _count_words(folded: str) -> int:
    return folded.count(" ") + bool(folded)


class _TermMatcher:
    """Matches terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := normalize_text(entry):
                pattern = f" {normalized}" if entry.endswith("*") else f" {normalized} "
                metadata = term_id, len(pattern) - 1, len(normalized)
                self._automaton.add_word(
                    pattern, (*self._automaton.get(pattern, ()), metadata)
                )
        self._automaton.make_automaton()

    def find(self, folded: str) -> list[tuple[int, int, int]]:
        """Return ``(term index, start, end)`` for each match in normalized text that is not inside an exception."""
        hits = self._automaton.iter(f" {folded} ") if len(self._automaton) else ()
        spans = [
            (term_id, last - offset, last - offset + size)
            for last, entries in hits
            for term_id, offset, size in entries
        ]
        matches, exception_end = [], 0
        for term_id, start, end in sorted(
            spans, key=lambda span: (span[1], span[0] is not None)
        ):
            if term_id is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                matches.append((term_id, start, end))
        return matches


def _compute_term_densities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per batch, yield the toxic document frequency and per-class length-normalized count of each word and stem."""
    for batch in batches:
        tokens = pc.ascii_split_whitespace(batch["text"])
        words, doc_indices = (
            tokens.flatten().dictionary_encode(),
            tokens.value_parent_indices().to_numpy(),
        )
        word_ids, is_toxic = (
            words.indices.to_numpy(),
            batch["label"].to_numpy()[doc_indices] == 1,
        )
        weights = (tokens.value_lengths().to_numpy() + Lexicon.damping)[
            doc_indices
        ] ** -0.5
        toxic, clean = (
            np.bincount(word_ids, weights * mask, len(words.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        stems = (
            pc.utf8_replace_slice(words.dictionary, size, _UNBOUNDED_LENGTH, "*")
            for size in _STEM_LENGTHS
        )
        for min_len, terms in [(1, words.dictionary), *zip(_STEM_LENGTHS, stems)]:
            terms = pc.if_else(
                pc.greater_equal(pc.utf8_length(words.dictionary), min_len), terms, ""
            ).dictionary_encode()
            term_ids, num_terms = terms.indices.to_numpy(), len(terms.dictionary)
            doc_term_pairs = pc.unique(
                doc_indices[is_toxic] * num_terms + term_ids[word_ids[is_toxic]]
            ).to_numpy()
            densities = (
                np.bincount(term_ids, density, num_terms).astype(float)
                for density in (toxic, clean)
            )
            columns = [
                terms.dictionary,
                np.bincount(doc_term_pairs % num_terms, minlength=num_terms),
                *densities,
            ]
            yield pa.record_batch(columns, ["term", "documents", "toxic", "clean"])


def _select_candidate_terms(
    sample: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> list[str]:
    """Return words and stems with high lift in toxic documents, ranked by document frequency times log lift."""
    densities = sample.mapInArrow(
        _compute_term_densities,
        "term string, documents long, toxic double, clean double",
    )
    totals = densities.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in densities.columns[1:])
    )
    lift = (col("toxic") / num_toxic) / (
        (col("clean") + Lexicon.damping**-0.5) / (num_clean + 1)
    )
    candidates = totals.filter(
        (col("term") != "")
        & (col("documents") >= _MIN_DOC_FREQUENCY)
        & (lift >= _MIN_LIFT)
    )
    # When a word and its stems match the same occurrences, keep only the most specific term.
    equivalent_terms = candidates.groupBy(
        left("term", lit(_STEM_LENGTHS[0])), "documents", "toxic", "clean"
    )
    specificity = struct(
        length(btrim("term", lit("*"))), ~col("term").endswith("*"), "term"
    )
    distinct = equivalent_terms.agg(max_by("term", specificity).alias("term"))
    return [
        row.term
        for row in distinct.orderBy(desc(col("documents") * log(lift)), "term").take(
            max_terms
        )
    ]


def _find_exception_phrases(
    sample: DataFrame, matcher: _TermMatcher, limit: int
) -> list[str]:
    """Return the most frequent bigrams that contain a matched word and occur only in clean documents."""

    def extract_bigrams(text: str) -> list[str]:
        padded, phrases = f"{text}  ", set()
        for _, start, end in matcher.find(text):
            end = padded.index(" ", end)
            phrases.add(text[text.rfind(" ", 0, max(start - 1, 0)) + 1 : end])
            phrases.add(text[start : padded.index(" ", end + 1)])
        return [phrase for phrase in phrases if " " in phrase]

    bigrams_udf = make_text_udf(
        lambda texts: [extract_bigrams(text) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )
    phrases = sample.select("label", explode(bigrams_udf("text")).alias("phrase"))
    counts = phrases.groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    safe_phrases = counts.filter(
        (col("toxic") == 0) & (col("clean") >= _MIN_DOC_FREQUENCY)
    )
    return [
        row.phrase for row in safe_phrases.orderBy(desc("clean"), "phrase").take(limit)
    ]


def _count_terms(
    batches: Iterator[pa.RecordBatch], matcher: _TermMatcher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        term_counts = [
            Counter(term for term, _, _ in matcher.find(text)) for text in texts
        ]
        yield pa.record_batch(
            {
                "label": batch["label"],
                "words": pa.array(map(_count_words, texts), pa.int32()),
                "terms": pa.array(
                    [list(counts) for counts in term_counts], pa.list_(pa.int32())
                ),
                "counts": pa.array(
                    [list(counts.values()) for counts in term_counts],
                    pa.list_(pa.int32()),
                ),
            }
        )


def _fit_weights(
    sample: DataFrame, matcher: _TermMatcher, size: int
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression and return its bias and sparse, non-negative weights."""
    schema = "label int, words int, terms array<int>, counts array<int>"
    examples = sample.mapInArrow(
        partial(_count_terms, matcher=matcher), schema
    ).toArrow()
    labels, doc_lengths, terms, counts = (
        column.combine_chunks() for column in examples.columns
    )
    labels, doc_indices = labels.to_numpy(), sizes_to_parent_indices(
        terms.value_lengths().to_numpy()
    )
    terms = terms.flatten().to_numpy()
    features = counts.flatten().to_numpy() / np.sqrt(
        doc_lengths.to_numpy()[doc_indices] + Lexicon.damping
    )

    def fit(l1_penalty: float, feature_mask: np.ndarray) -> np.ndarray:
        def compute_gradient(params: np.ndarray) -> np.ndarray:
            errors = (
                sigmoid(
                    params[-1]
                    + np.bincount(doc_indices, features * params[terms], len(labels))
                )
                - labels
            )
            grads = (
                np.bincount(terms, features * errors[doc_indices], size)
                + l1_penalty
                + _L2_PENALTY * params[:-1]
            )
            return np.append(grads * feature_mask, errors.sum())

        initial = np.append(np.zeros(size), Lexicon.bias)
        return minimise_with_adam(
            compute_gradient,
            initial,
            rate=2.0,
            steps=600,
            floor=np.append(np.zeros(size), -np.inf),
        )

    params = fit(0.0, fit(_L1_PENALTY, np.ones(size, bool))[:-1] > 1)
    return float(params[-1]), params[:-1]
