"""Tests for the multi-pattern automaton and secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetscope.llm.automaton import compile_patterns
from fleetscope.llm.queries import secret_findings
from fleetscope.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Scanner,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    make_documents,
    with_clashing_columns,
)
from tests.support import (
    get_data_folder,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def reference_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_automaton_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"], anchored=True).steps) == 5
    assert len(compile_patterns(["(a|b)*abb"], anchored=False).steps) == 4
    assert len(compile_patterns(["a+|aa+|a{3,}"], anchored=True).steps) == 3


def test_single_pass_finds_start_offsets_for_all_patterns():
    patterns = ["(a|bc)+d?", "(?i)B{2,3}[^a]", r"é.\d", "(?:ab)*c{2}", r"[\x41-C]\s\W"]
    text = "".join(random.Random(1).choices("aabbccdBé1 €\n", k=3000))
    data = np.frombuffer(text.encode(), np.uint8)
    reverse_offsets, match_masks = compile_patterns(
        patterns, anchored=False, backward=True
    ).matches_at(data[::-1])
    for pattern_index, pattern in enumerate(
        re.compile(pattern, re.ASCII) for pattern in patterns
    ):
        expected = {
            len(text[:position].encode())
            for position in range(len(text))
            if pattern.match(text, position)
        }
        assert (
            expected
            and set(
                len(data) - 1 - reverse_offsets[match_masks >> pattern_index & 1 == 1]
            )
            == expected
        )


@pytest.mark.parametrize(
    "pattern", ["a*", "^a", r"a\b", "a+?", "(?=a)b", r"(a)\1", "[é]"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], anchored=False)


def test_base_rules_match_backtracking_regex_on_adversarial_text():
    rng = random.Random(2)
    parts = [
        "token",
        "ToKeN",
        "api_key",
        "apikey",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        '"',
        "AKIA",
        "0123456789",
        "abc",
        "é",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(3000)]
    texts += [
        "secret" + " " * 5000 + "= madeup",
        "f" * 3000,
        "\N{KELVIN SIGN}".join(["to", "en=madeup"]),
    ]
    assert Scanner(BASE_RULES).spans(pa.array(texts)) == [
        reference_spans(text) for text in texts
    ]


def test_rejected_match_still_consumes_input():
    assert Scanner(RULES).spans(pa.array(["token=token: madeup", "token: madeup"])) == [
        [],
        [("assign", 0, 13)],
    ]


@pytest.mark.parametrize(
    "kind, secret",
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----",
        ),
        ("web_token", "eyJmadeup00.eyJmadeup00.madeup00"),
        ("bearer", "Bearer " + "madeup" * 5),
        ("url_login", "://someone:madeup@"),
        ("github", "ghp_" + "MadeUp" * 6),
        ("slack", "xoxb-" + "made-up" * 3),
        ("google", "AIza" + "made_up" * 5),
        ("stripe", "sk_live_" + "MadeUp" * 4),
    ],
)
def test_each_additional_rule_detects_its_secret_format(kind, secret):
    assert Scanner(RULES).spans(pa.array([f"é {secret} x"])) == [
        [(kind, 2, 2 + len(secret))]
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "a" * 12,
        "a" * 12,
        ACCESS_KEY,
        ACCESS_KEY,
        "é " * 1_000_000 + ACCESS_KEY,
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, [0, 1, 2, 3, 4, 4, None])
    )
    actual = [
        [tuple(span.values()) for span in spans]
        for spans in collect_ordered_by_id(scan_secrets(docs_df), "secrets")
    ]
    assert actual == [
        [],
        [],
        [],
        [],
        [("access", 0, 20)],
        [("access", 0, 20)],
        [("access", 2_000_000, 2_000_020)],
    ]
    assert_clashing_columns_preserved(scan_secrets(docs_df))
    assert scan_secrets(scan_secrets(make_documents(spark, []))).toArrow().shape == (
        0,
        3,
    )


def test_redaction_masks_overlapping_spans_once(spark):
    texts = [None, "", "nothing", f'é token = "{"ab" * 20}" and {ACCESS_KEY}.']
    assert collect_ordered_by_id(
        redact_secrets(make_documents(spark, texts)), "text"
    ) == [None, "", "nothing", 'é [REDACTED]" and [REDACTED].']


def test_full_table_findings_match_reference(spark):
    expected = []
    for doc in read_records(get_data_folder("sf0.01"), "documents"):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = secret_findings(spark, get_data_folder("sf0.01"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
