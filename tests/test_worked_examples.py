"""Small examples with hand-computed results that document each job's business rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.support import (
    timestamp_at,
    make_deployment_tables,
    make_events,
    make_status_docs,
    make_series,
    status_doc,
    tagged,
    make_unit,
)


@pytest.mark.parametrize(
    ("units", "expected"),
    [
        ({"a/0": "waiting", "b/0": "error"}, ("error", "b", 1, False)),
        (
            {"a/0": "active", "b/2": "active", "b/10": "active"},
            ("pending", "b", 0, False),
        ),
        ({"a/0": "active", "b/0": "active", "b/1": "error"}, ("ready", None, 0, True)),
    ],
)
def test_unit_zero_of_each_required_app_determines_readiness(
    tables, result, units, expected
):
    history = make_status_docs(
        (2, status_doc(units)),
        (3, '{"error": "login expired"}'),
        (1, status_doc({"a/0": "error"})),
    )
    tables.add(**make_deployment_tables(required_apps=["a", "b"]), status_docs=history)
    assert result("model_readiness") == [("m", *expected)]


def test_unit_names_sort_lexicographically_but_address_uses_document_order(
    tables, result
):
    units = {name: make_unit(address=f"at {name}") for name in ("a/2", "a/10", "a/0")}
    action_results = [
        {"command": "ingress-address", "stdout": "\n"},
        {"command": "private-address", "stdout": "inner\r\nx"},
    ]
    tables.add(
        status_docs=make_status_docs((1, status_doc(units))),
        action_results=make_events(*action_results, model="m", unit="a/0"),
    )
    assert result("application_units", "unit_names") == [("a/0,a/10,a/2",)]
    assert result("app_address") == [("m", "a", "a/2", "at a/2", "inner", "private")]


def test_field_type_mismatch_does_not_invalidate_document(tables, result):
    mistyped_doc = json.dumps(
        {"applications": {"a": {"units": [1]}, "b": {"units": {"b/0": make_unit()}}}}
    )
    tables.add(
        status_docs=make_status_docs(
            (1, status_doc({"a/0": "active"})), (2, mistyped_doc)
        )
    )
    assert result("status_units", "unit") == [("b/0",)]
    assert result("status_change_feed", "seq", "unit", "change_kind") == [
        (1, "a/0", "added"),
        (2, "a/0", "removed"),
        (2, "b/0", "added"),
    ]


def test_leader_detection_requires_case_sensitive_match(tables, result):
    stdout_by_unit = {"a/0": "True\n", "a/1": "true", "a/2": "False", "b/0": None}
    action_results = (
        {"unit": name, "stdout": stdout} for name, stdout in stdout_by_unit.items()
    )
    tables.add(
        action_results=make_events(*action_results, model="m", command="is-leader")
    )
    assert result("unit_leaders") == [("m", "a", 3, 1, "a/0"), ("m", "b", 1, 0, "")]


def test_app_active_only_before_its_predecessor_is_not_ready(tables, result):
    history = [(10, "b/0"), (20, "a/0"), (25, "c/0"), (4000.9, "b/0")]
    docs = make_status_docs(
        *((seconds, status_doc({name: "active"})) for seconds, name in history)
    )
    tables.add(
        **make_deployment_tables(required_apps=["a", "b", "c", "a"]), status_docs=docs
    )
    assert result("time_to_ready", "pos", "seconds_after_start") == [
        (0, 20),
        (1, 4000),
        (2, None),
        (3, None),
    ]


def test_availability_is_split_at_midnight(tables, result):
    up = status_doc({"a/0": "active"})
    down = status_doc({"a/0": "active", "a/1": None})
    tables.add(
        status_docs=make_status_docs((86_000.9, up), (86_500, down), (86_800, up))
    )
    assert result(
        "app_availability", "status_day", "observed_seconds", "availability"
    ) == [
        (dt.date(2024, 3, 1), 400, 1.0),
        (dt.date(2024, 3, 2), 400, 0.25),
    ]


def test_mappings_merge_but_lists_are_replaced(tables, result):
    layers = {
        "values-old.yaml": "db: {pool: {low: 1, high: 5}, user: a}\nhosts: [x, y]\nimage: 7.10",
        "values-new.yaml": "db: {pool: {high: 9}}\nhosts: [z]",
        "values.set": "db.user=,image.tag=a=b,dry-run",
    }
    tables.add(
        config_files=make_events(
            *({"file_name": name, "body": body} for name, body in layers.items()),
            host="h",
            model="m",
        )
    )
    assert dict(result("release_values_merge", "setting_path", "setting")) == {
        "db.pool.low": "1",
        "db.pool.high": "9",
        "db.user": "",
        "hosts[0]": "z",
        "image.tag": "a=b",
    }


def test_all_listing_formats_parse_to_same_resources(tables, result):
    bodies = {
        "json": '[{"Name": "a, \\"b\\"", "ID": "1", "detail": null}, {"name": "no id"}]',
        "csv": 'detail,NAME,id\r\n\r\n,"a, ""b""",1\r\n,no id,\r\n',
        "table": 'notice\n+---+\n| Id | name |\n+---+\n| 1  | a, "b" |\n|    | no id |\n',
    }
    tables.add(
        listings=make_events(
            *({"layout": layout, "body": bodies[layout]} for layout in bodies),
            model="m",
            kind="k",
        )
    )
    assert (
        result("listing_rows", "pos", "resource_id", "res_name", "detail")
        == [(0, "1", 'a, "b"', None)] * 3
    )


@pytest.mark.parametrize(("existing", "to_create"), [(0, 10), (4, 6), (12, 0)])
def test_floating_ip_pool_is_filled_to_target_size(tables, result, existing, to_create):
    listing = {
        "kind": "floating_ip",
        "layout": "csv",
        "body": "id\n" + "f\n" * existing,
    }
    tables.add(
        **make_deployment_tables(virt="kvm"), listings=make_events(listing, model="m")
    )
    assert result("cloud_baseline_setup", "existing", "to_create") == [
        (existing, to_create)
    ]


def test_subnet_gateway_and_pool_are_derived_from_cidr(tables, result):
    tables.add(
        subnet_requests=make_events(
            {"cidr": "10.5.5.77/24"}, model="m", net_name="n", is_external=False
        )
    )
    addresses = result("subnet_plan", "block", "gateway", "pool_start", "pool_end")
    assert addresses == [("10.5.5.0/24", "10.5.5.1", "10.5.5.2", "10.5.5.254")]
    assert result("subnet_plan", "dhcp", "network_type", "segment_id") == [
        (True, "gre", 5)
    ]


def test_as_of_read_matches_write_at_same_timestamp_even_if_null(tables, result):
    log = [
        {"op": "get", "ts": 1},
        {"op": "get", "ts": 2},
        {"op": "set", "ts": 2},
        {"op": "get", "ts": 10**6},
    ]
    tables.add(kv_log=make_events(*log, model="m", state_key="k", fallback="spare"))
    assert set(result("kv_as_of", "seq", "read_value", "write_seq")) == {
        (1, "spare", None),
        (2, None, 3),
        (4, None, 3),
    }


def test_retention_keeps_last_ten_backups_by_name(tables, result):
    names = [f"config.backup.2024-03-{day:02d}T00:00:00" for day in range(12, 0, -1)]
    backups = [
        {"host": host, "file_name": name}
        for host, count in (("full", 12), ("fine", 10))
        for name in names[:count]
    ]
    tables.add(config_files=make_events(*backups, body="é"))
    assert result("retention_purge") == [
        ("full", names[11], 12, 2),
        ("full", names[10], 11, 2),
    ]


def test_session_ends_only_when_gap_exceeds_five_minutes(tables, result):
    tables.add(
        log_lines=make_events(
            tagged(299), tagged(599, "still"), tagged(899.000001, "anew")
        )
    )
    assert result("log_sessions", "session_no", "n_lines", "last_message") == [
        (1, 2, "still"),
        (2, 1, "anew"),
    ]


def test_incident_context_window_bounds_are_inclusive(tables, result):
    lines = [
        tagged(699.9, "db"),
        tagged(700, "mongodb"),
        tagged(1000, "now"),
        tagged(1300, "DB"),
        tagged(1300.1, "db"),
    ]
    error_doc = status_doc({"db/3": "error"})
    tables.add(
        status_docs=make_status_docs((1000, error_doc), (1100, error_doc)),
        log_lines=make_events(*lines),
    )
    assert result("incident_log_context") == [
        (1, "db", "m", timestamp_at(1000), 2, 1, 1, "now")
    ]


def test_counter_reset_counts_from_zero(tables, result):
    tables.add(
        metric_samples=make_series(
            "requests_total", {270: 100, 300: 130, 315: float("nan"), 330: 12}
        )
    )
    assert result("counter_increase") == [(1, timestamp_at(300), 42.0, 1, 0.7)]


def test_reading_is_forward_filled_for_less_than_five_minutes(tables, result):
    tables.add(metric_samples=make_series("cpu_percent", {60: 1, 60.5: 2}))
    assert result("metric_dashboard_grid", "grid_ts", "cpu_percent") == [
        (timestamp_at(60), 1.0),
        *((timestamp_at(seconds), 2.0) for seconds in range(120, 361, 60)),
    ]
