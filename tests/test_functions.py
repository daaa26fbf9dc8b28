"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from fleetscope.functions import addresses, hardware, text, times
from fleetscope.functions.json_text import parse_json_strict
from fleetscope.functions.yaml_text import json_to_yaml, yaml_to_json
from tests.support import timestamp_at


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"given {data_type}"
        ).coalesce(1)
        actual = [
            value for (value,) in input_df.select(expression(F.col("given"))).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_megabytes_rounds_down_without_precision_loss(check):
    sizes = {
        "512": 512,
        "7.5G": 7680,
        "2T": 2_097_152,
        "10.99M": 10,
        "0.0009765625G": 1,
        "0.0009765624G": 0,
    }
    malformed = dict.fromkeys(
        ["", "G", "1.G", ".5G", "2g", "1234567890", "1\n", "-1", "1e3", None]
    )
    check(hardware.megabytes, {**sizes, f"0.{'9' * 30}T": 1_048_575, **malformed})


def test_duplicate_hardware_keys_use_last_value(check):
    check(
        hardware.canonical_hardware,
        {"b=1  a=x=y flag b=": "a=x=y b=", "a-b=1 a=2": "a=2 a-b=1", "flag": None},
    )
    check(
        hardware.zone,
        {"availability-zone=z availability-zone=": None, "x-availability-zone=z": None},
    )


def test_addresses_round_trip(check):
    valid = {address: address for address in ("0.0.0.0", "10.5.5.1", "255.255.255.255")}
    malformed = dict.fromkeys(
        [
            "10.5.5",
            "10.5.5.256",
            "10.05.5.1",
            " 10.5.5.1",
            "10.5.5.1\n",
            "١.٢.٣.٤",
            None,
        ]
    )
    check(
        lambda col: addresses.int_to_ipv4(addresses.address_number(col)),
        {**valid, **malformed},
    )


def test_placeholders_are_filled_once_and_longest_first(check):
    replacements = create_map(
        *map(lit, ["HOST", "HOST_TLS", "HOST_TLS", r"a/b&$1\ ", "A.B", "dot"])
    )
    cases = {
        "HOST_TLS HOST": r"a/b&$1\  HOST_TLS",
        "xHOSTx host": "xHOST_TLSx host",
        "A.B AxB": "dot AxB",
    }
    check(
        lambda col: text.fill_placeholders(col, replacements),
        {**cases, "": "", None: None},
    )


def test_lines_end_at_line_feeds_only(check):
    check(
        text.first_line,
        {
            "a\r\nb": "a",
            "a\r\r\nb": "a\r",
            "a\rb": "a\rb",
            "a\r": "a\r",
            "\nb": "",
            None: None,
        },
    )


def test_colour_codes_are_removed_in_one_pass(check):
    check(
        text.without_colours,
        {
            "\x1b[32m\x1b[1mok\x1b[m": "ok",
            "\x1b[\x1b[0m0m": "\x1b[0m",
            "\x1b[2K": "\x1b[2K",
        },
    )


def test_base64_has_no_line_breaks(check):
    check(
        text.base64_text,
        {"é" * 100: base64.b64encode("é".encode() * 100).decode(), "": "", None: None},
    )


def test_strict_json_parsing_requires_a_single_complete_value(check):
    malformed = [
        '{"a": "x"} more',
        '{"a": "x"}{}',
        '{"a": "x"},{}',
        '{"a": "x"}]',
        '{"a": "x", "b": tru}',
        "{'a': 'x'}",
    ]
    malformed += [
        '{"a": "x"}],"x":[1',
        '{"a": "x"}],"x":[{}',
        '{}],"":[{"a": "x"}',
        '{"a": "x"}],"x":[]}}',
    ]
    cases = {
        ' {"a": "x"}\n': "x",
        **dict.fromkeys([*malformed, '{"a": "x"', '[{"a": "x"}]', "", None]),
    }
    check(lambda col: parse_json_strict(col, "struct<a: string>")["a"], cases)


def test_yaml_scalars_are_preserved_as_strings(check):
    cases = {
        "a: 1.10\n5: [0443, no, ~, 'q']\nb:": '{"a": "1.10", "5": ["0443", "no", "~", "q"], "b": ""}'
    }
    check(lambda col: yaml_to_json(col)["json"], cases)


def test_invalid_yaml_reports_failure_reason(check):
    alias_bomb = "\n".join(
        ["k0: &k0 [x]", *(f"k{n}: &k{n} [*k{n - 1}, *k{n - 1}]" for n in range(1, 60))]
    )
    reasons = {
        None: "no_body",
        "": "not_a_mapping",
        "- a": "not_a_mapping",
        "a: {b": "broken_yaml",
        "a: 1\n---\nb: 2": "broken_yaml",
        "a: *unknown": "broken_yaml",
        "a: &loop [*loop]": "unexpandable_aliases",
        "[a]: b": "unsupported_yaml",
        alias_bomb: "unexpandable_aliases",
        "a: &shared {b: c}\nd: *shared": None,
    }
    check(lambda col: yaml_to_json(col)["reason"], reasons)


def test_json_to_yaml_round_trip(check):
    strings = [
        "",
        " x ",
        "a: b #c",
        "- x",
        "'",
        '"',
        "\n",
        "a\r\nb\n",
        "\x00\x85 ﻿",
        "𝔸",
        "*a",
        "k" * 2000,
    ]
    document = json.dumps(
        {"values": strings, "keys": dict.fromkeys(strings, {}), "none": []}
    )
    check(lambda col: yaml_to_json(json_to_yaml(col))["json"], {document: document})


def test_dates_use_utc_before_and_after_the_epoch(check):
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, dt.UTC)
    days = {
        timestamp_at(0): dt.date(2024, 3, 1),
        timestamp_at(-1e-6): dt.date(2024, 2, 29),
        before_epoch: dt.date(1969, 12, 31),
    }
    check(times.utc_day, days, "timestamp")
    check(
        times.utc_text, {timestamp_at(61.5): "2024-03-01T00:01:01+00:00"}, "timestamp"
    )
