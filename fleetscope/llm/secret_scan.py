"""Detect and redact credentials in text, with all rules compiled into a single DFA.

One backward pass over the bytes finds where each rule's matches start, so its cost does not
depend on the number of rules. Only the matches themselves are rescanned, to find where they end.
No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fleetscope.llm.automaton import SEPARATOR, compile_patterns, iter_set_bits
from fleetscope.llm.batches import make_text_udf, sanitize_text


class Rule(NamedTuple):
    """A detection rule for one kind of secret. Its matches are leftmost-longest and non-overlapping.

    A match is then dropped if it is shorter than ``min_bytes`` or does not fully match ``confirm``.
    """

    kind: str
    pattern: str
    min_bytes: int = 1
    confirm: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", confirm=_ASSIGNMENT_PATTERN + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", min_bytes=20),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_bytes=30),
    Rule("bearer", r"Bearer [\w.~+/-]+=*", min_bytes=32),
    Rule("url_login", r"://[\w.%+-]+:[\w.%+!$*~=-]+@"),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", min_bytes=40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    Rule("google", r"AIza[\w-]+", min_bytes=39),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", min_bytes=28),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, sorted by start offset and then by rule order.

    Offsets are in code points and the end is exclusive. Spans from different rules may overlap. Rows
    are scanned independently, so duplicate rows are preserved. A null text has no spans.
    """
    return docs.withColumn(
        "secrets",
        make_text_udf(Scanner(rules).spans, _SPANS_TYPE)(sanitize_text(text_column)),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``. A null text stays null."""
    scanner = Scanner(rules)
    redact_udf = make_text_udf(
        lambda texts: scanner.redacted(texts, mask.encode()), pa.string()
    )
    return docs.withColumn(
        text_column, coalesce(redact_udf(sanitize_text(text_column)), text_column)
    )


class Scanner:
    """Scans batches of texts for secrets using the compiled rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = tuple(rules)
        self._starts = compile_patterns(
            [rule.pattern for rule in rules], anchored=False, backward=True
        )
        self._ends = [
            compile_patterns(
                [rule.pattern, rule.confirm or rule.pattern], anchored=True
            )
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans in each text, with offsets in code points."""
        return [
            _to_code_point_spans(text, byte_spans) if byte_spans else []
            for text, byte_spans in self._byte_spans(texts)
        ]

    def redacted(self, texts: pa.Array, mask: bytes) -> list[bytes | None]:
        """Return each text with its secrets redacted, or None if it has no secrets."""
        return [
            _redact_spans(text, byte_spans, mask) if byte_spans else None
            for text, byte_spans in self._byte_spans(texts)
        ]

    def _byte_spans(self, texts: pa.Array) -> list[tuple[bytes, list]]:
        texts = texts.cast(pa.large_binary()).to_pylist()
        buffer = SEPARATOR.join(texts)
        offsets = [0, *accumulate(len(text) + len(SEPARATOR) for text in texts)]
        reverse_offsets, rule_bitmasks = self._starts.matches_at(
            np.frombuffer(buffer, np.uint8)[::-1]
        )

        spans_by_row = [[] for _ in texts]
        resume_at = [0] * len(self._rules)
        for start, rule_bitmask in zip(
            (len(buffer) - 1 - reverse_offsets)[::-1].tolist(),
            rule_bitmasks[::-1].tolist(),
        ):
            for rule_index in iter_set_bits(rule_bitmask):
                if start < resume_at[rule_index]:
                    continue
                end, match_bitmask = self._ends[rule_index].longest_match(buffer, start)
                rule, resume_at[rule_index] = self._rules[rule_index], end
                if match_bitmask == 0b11 and end - start >= rule.min_bytes:
                    row_index = bisect_right(offsets, start) - 1
                    spans_by_row[row_index].append(
                        (
                            rule.kind,
                            start - offsets[row_index],
                            end - offsets[row_index],
                        )
                    )
        return list(zip(texts, spans_by_row))


def _to_code_point_spans(text: bytes, spans: list) -> list[tuple[str, int, int]]:
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    kinds, *byte_offsets = zip(*spans)
    return list(
        zip(
            kinds,
            *(
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).tolist(),
        )
    )


def _redact_spans(text: bytes, spans: list, mask: bytes) -> bytes:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])
