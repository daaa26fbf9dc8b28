"""Boundary tests for each job, with hand-computed expected results. The malformed values are synthetic."""

from __future__ import annotations

import datetime as dt
import json

from fleetscope.jobs import JOBS
from tests.support import (
    timestamp_at,
    make_deployment_tables,
    make_events,
    make_status_docs,
    collect_sorted_rows,
    status_doc,
    tagged,
    make_unit,
)


def listing(kind: str, *entries: dict, **event_fields) -> dict:
    return {"kind": kind, "layout": "json", "body": json.dumps(entries), **event_fields}


def make_uploads(**bodies: str) -> list[dict]:
    indexed_files = enumerate(bodies.items())
    return [
        {"doc_id": doc_id, "bundle_id": 1, "file_name": f"{name}.yaml", "body": body}
        for doc_id, (name, body) in indexed_files
    ]


def test_hardware_zones_and_idle_machines(tables, result):
    machines = {
        "0": ("started", "mem=1.5G cores=2 cores=x stray availability-zone=b"),
        "1": ("started", "cores=4 availability-zone=B root-disk=1T"),
        "2": ("down", "availability-zone="),
        "3": ("started", None),
    }
    previous_units, current_units = (
        {"web/0": make_unit(machine=machine)} for machine in ("1", "0/lxd/7")
    )
    tables.add(
        status_docs=make_status_docs(
            (1, status_doc(previous_units, machines)),
            (2, status_doc(current_units, machines)),
            (3, "cut off"),
        )
    )
    tables.add(
        action_results=make_events(
            {"unit": "web/0"}, {"unit": "web/1"}, {}, model="m", command="is-leader"
        )
    )
    assert sorted(
        result(
            "status_machines",
            "machine",
            "hardware",
            "cores",
            "mem_mb",
            "disk_mb",
            "zone",
        )
    ) == [
        ("0", "availability-zone=b cores=x mem=1.5G", None, 1536, None, "b"),
        ("1", "availability-zone=B cores=4 root-disk=1T", 4, None, 1_048_576, "B"),
        ("2", "availability-zone=", None, None, None, None),
        ("3", None, None, None, None, None),
    ]
    assert result("model_zones") == [("m", 2, "B, b", "B", 2)]
    assert result("idle_machines") == [
        ("m", "1", 4, None, timestamp_at(1)),
        ("m", "3", None, None, None),
    ]
    assert result("unit_lookup") == [
        ("m", "web/0", True, "active", "idle", "0/lxd/7", None),
        ("m", "web/1", False, None, None, None, None),
    ]


def test_parent_refs_resolve_only_against_latest_listing_of_same_model(tables, result):
    ports = [
        {"id": "gone", "parent_kind": "network", "parent_id": "n"},
        {"id": "unlisted", "parent_kind": "router", "parent_id": "r"},
        {"id": "own", "parent_kind": "port", "parent_id": "own"},
        {"id": "half", "parent_id": "n"},
    ]
    networks = (
        listing("network", {"id": "n"}),
        listing("network"),
        listing("network", {"id": "n"}, model="other"),
    )
    tables.add(listings=make_events(listing("port", *ports), *networks, model="m"))
    assert result("dangling_refs", "resource_id", "parent_listed") == [
        ("gone", True),
        ("unlisted", False),
    ]


def test_first_nameserver_requires_exact_match_in_latest_response(tables, result):
    resolver_config = "# nameserver a\r\n nameserver b\r\nNameserver c\r\nnameserver\td e\r\nnameserver f"
    responses = (
        {"unit": "a/0", "stdout": resolver_config},
        {"unit": "b/0", "stdout": resolver_config},
        {"unit": "b/0"},
    )
    tables.add(
        action_results=make_events(
            *responses,
            {"unit": "c/0", "stdout": "nameserver \r\n"},
            model="m",
            command="resolver-config",
        )
    )
    assert result("first_nameserver") == [("m", "a/0", "d", 4), ("m", "c/0", "", 1)]


def test_rollup_distinguishes_null_model_from_subtotal(tables, result):
    tables.add(
        log_lines=make_events(tagged(5), tagged(9), {"ts": 7, "origin": "system"}) * 2
    )
    assert set(result("log_rollup")) == {
        (0, None, None, None, 3, timestamp_at(5), timestamp_at(9)),
        (1, "m", None, None, 2, timestamp_at(5), timestamp_at(9)),
        (2, "m", "h", None, 2, timestamp_at(5), timestamp_at(9)),
        (3, "m", "h", "INFO", 2, timestamp_at(5), timestamp_at(9)),
        (1, None, None, None, 1, timestamp_at(7), timestamp_at(7)),
        (2, None, None, None, 1, timestamp_at(7), timestamp_at(7)),
        (3, None, None, "OTHER", 1, timestamp_at(7), timestamp_at(7)),
    }


def test_pools_compare_addresses_numerically_and_adjacent_subnets_do_not_overlap(
    tables, result
):
    requests = [
        {
            "net_name": "a",
            "cidr": "10.0.0.0/24",
            "floating_range": "10.0.0.9:10.0.0.12",
        },
        {
            "net_name": "b",
            "cidr": "10.0.0.77/24",
            "floating_range": "10.0.0.9:10.0.0.10",
        },
        {"net_name": "c", "cidr": "10.0.0.252/30"},
        {"net_name": "d", "cidr": "10.0.1.0/24"},
    ]
    allocated_ips = (
        {"id": str(index), "detail": f"10.0.0.{octet}"}
        for index, octet in enumerate(["9", "10", "10", "011", "12", "100"])
    )
    tables.add(subnet_requests=make_events(*requests, model="m", is_external=True))
    tables.add(listings=make_events(listing("floating_ip", *allocated_ips), model="m"))
    assert result("floating_pool_usage") == [
        ("m", "a", 4, 3, 1, "10.0.0.11"),
        ("m", "b", 2, 2, 0, None),
    ]
    assert result("subnet_overlaps") == [
        ("m", "a", "b", "same", 256),
        ("m", "a", "c", "a_holds_b", 4),
        ("m", "b", "c", "a_holds_b", 4),
    ]


def test_step_completes_at_first_result_and_reports_latest_result(tables, result):
    writes = [
        (10.9, "r.01_a", "first"),
        (99, "r.01_a", "again"),
        (5, "r.02_b", None),
        (7, "other.03_c", "foreign"),
    ]
    set_events = (
        {
            "ts": ts,
            "state_key": f"deploy.{step}.after-deploy.result",
            "state_value": value,
        }
        for ts, step, value in writes
    )
    tables.add(
        **make_deployment_tables(), kv_log=make_events(*set_events, model="m", op="set")
    )
    tables.add(
        deployments=[{"model": "idle", "recipe": "r", "created_at": timestamp_at(0)}]
    )
    assert result("step_funnel") == [
        ("r", "01_a", 1, 0, 0.5, 10.0, 10),
        ("r", "02_b", 1, 1, 0.5, 0.0, 0),
    ]
    assert sorted(result("step_results", "step", "result", "runs")) == [
        ("01_a", "again", 2),
        ("02_b", None, 1),
        ("03_c", "foreign", 1),
    ]


def test_45_second_gap_counts_as_missed_scrape_and_window_start_is_inclusive(
    tables, result
):
    readings = [
        (0, 1.0),
        (44.5, 1.0),
        (44.5, 0.0),
        (89.5, 1.0),
        (90, 1.0),
        (195, float("nan")),
    ]
    samples = make_events(
        *({"ts": ts, "reading": reading} for ts, reading in readings),
        model="m",
        target_id=1,
        metric="up",
    )
    labels = {"zone": "plain", "__meta_kubernetes_node_label_zone": "mapped"}
    targets = [
        {"target_id": target_id, "model": "m", "job": "nodes", "labels": labels}
        for target_id in (1, 2)
    ]
    tables.add(
        metric_samples=[*samples, *samples, {**samples[0], "seq": 99, "target_id": 3}],
        scrape_targets=targets,
    )
    assert result("scrape_health") == [
        (1, "m", "nodes", 5, 2, 4, 105, 0.75),
        (2, "m", "nodes", 0, 0, 0, None, None),
    ]
    assert result(
        "stream_metric_windows",
        "zone",
        "window_start",
        "n",
        "mean_value",
        "latest_value",
    ) == [
        ("mapped", timestamp_at(0), 1, 1.0, 1.0),
        ("mapped", timestamp_at(30), 2, 0.5, 0.0),
        ("mapped", timestamp_at(60), 1, 1.0, 1.0),
        ("mapped", timestamp_at(90), 1, 1.0, 1.0),
    ]


def test_log_burst_requires_fifty_lines_before_window_end(tables, result):
    tables.add(
        log_lines=make_events(
            *[tagged(3540)] * 48,
            {**tagged(3780), "origin": "container"},
            tagged(3839.9),
            tagged(3840),
        )
    )
    assert result("stream_log_bursts") == [("h", timestamp_at(3540), 50, 1)]


def test_failure_logs_use_inclusive_two_minute_lookback(tables, result):
    tables.add(
        log_lines=make_events(
            tagged(3529.9),
            tagged(3530),
            tagged(3650, "one"),
            tagged(3650, "two"),
            tagged(3650.1),
        )
    )
    commands = {"ts": 3650}, {"ts": 3650, "exit_code": 0}, {"ts": 9000, "exit_code": 1}
    tables.add(action_results=make_events(*commands, model="m", command="pkg-init"))
    assert result("stream_failure_logs") == [(1, "m", "pkg-init", 3, 4, "two")]


def test_reappearing_unit_is_not_marked_removed(tables, result):
    docs = (
        (20, status_doc({"a/0": "waiting"})),
        (30, status_doc()),
        (40, status_doc({"a/0": None})),
        (50, "cut off"),
    )
    tables.add(
        status_docs=make_status_docs(
            *docs, (10, status_doc({"a/0": "error", "b/0": "active"}))
        )
    )
    assert sorted(
        result(
            "stream_unit_table",
            "unit",
            "first_seen",
            "last_seen",
            "workload_status",
            "removed",
        )
    ) == [
        ("a/0", timestamp_at(10), timestamp_at(40), None, False),
        ("b/0", timestamp_at(10), timestamp_at(10), "active", True),
    ]


def test_sessions_that_never_succeed_count_against_every_retry_budget(tables, result):
    exit_codes = {"a": [0, 1], "b": [1, None, 0], "c": [1, 1, 0], "d": [1]}
    attempts = (
        {"session_id": session, "exit_code": code}
        for session in exit_codes
        for code in exit_codes[session]
    )
    tables.add(action_results=make_events(*attempts, model="m", command="pod-wait"))
    assert result("retry_budget") == [
        ("pod-wait", 0, 1, 0.25),
        ("pod-wait", 2, 2, 0.75),
    ]


def test_telemetry_gap_is_reported_after_more_than_one_hour(tables, result):
    tables.add(
        status_docs=make_status_docs((3601, status_doc())),
        log_lines=make_events(tagged(1)),
    )
    assert result("telemetry_gaps") == [("m", timestamp_at(3601), "metrics", None)]
    tables.add(
        metric_samples=make_events({"ts": 0.5}, model="m", target_id=1, metric="up")
    )
    assert result("telemetry_gaps") == [
        ("m", timestamp_at(3601), "metrics", timestamp_at(0.5))
    ]


def test_failed_cluster_check_does_not_fall_back_to_older_value(spark, tables, out_dir):
    client_paths = {"state_value": "/bin/client"}, {"state_value": ""}
    control_doc = status_doc(
        {"control/5": make_unit(address="10.0.0.5"), "control/0": make_unit()}
    )
    tables.add(
        **make_deployment_tables(keyword="containers"),
        status_docs=make_status_docs((1, control_doc)),
    )
    tables.add(
        kv_log=make_events(
            *client_paths, model="m", op="set", state_key="deploy.r.client.path"
        )
    )
    tables.add(
        action_results=make_events(
            {"exit_code": 1}, {"exit_code": 0}, model="m", command="cluster-info"
        )
    )
    verdicts_df = JOBS["cluster_verify"](spark, tables, out_dir)
    assert collect_sorted_rows(verdicts_df) == [
        ("m", "fail", False, True, True, "10.0.0.5:6443", "client")
    ]
    checks = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/checks"), "check", "passed"
    )
    assert checks == [("address", True), ("client", False), ("info", True)]


def test_allowed_user_options_take_precedence_and_rejected_options_omit_values(
    spark, tables, out_dir
):
    rules = [
        {"step_no": 1, "effect": effect, "file_name": f"{effect}.yaml"}
        for effect in ("add", "remove")
    ]
    deployment_tables = make_deployment_tables(
        overlay_rules=rules,
        allowed_options=["web.a", "web.b", "web.new.x", "gone.a", "dotless"],
    )
    deployment_tables["deployments"][0]["app_options"] = {
        "web.a": "",
        "web.b": None,
        "web.c": "1",
        "web.new.x": "2",
        "gone.a": "3",
        "dotless": "4",
    }
    files = make_uploads(
        bundle="applications: {web: {options: {a: 1, b: 1.10, c: 3}}, db: {options: {lost: 1}}}",
        remove="applications: {db: all}",
        add="applications: {web: {options: {c: 3}}, db: {options: {fresh: 1}}}",
    )
    assert collect_sorted_rows(
        JOBS["effective_app_options"](
            spark, tables.add(**deployment_tables, bundle_docs=files), out_dir
        )
    ) == [
        ("m", "db", "fresh", "1", "topology", "1", "add.yaml"),
        ("m", "web", "a", "", "user", "1", "bundle.yaml"),
        ("m", "web", "b", "1.10", "topology", "1.10", "bundle.yaml"),
        ("m", "web", "c", "3", "topology", "3", "add.yaml"),
        ("m", "web", "new.x", "2", "user", None, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/refused_options")) == [
        ("m", "dotless", "no_dot"),
        ("m", "gone.a", "unknown_app"),
        ("m", "web.b", "no_value"),
        ("m", "web.c", "not_allowed"),
    ]


def test_units_use_placements_in_order_then_fall_back_to_new_machines(
    spark, tables, out_dir
):
    bundle = """
        applications:
          b: {num_units: 5, to: ['lxd:1', '1', 'kvm:9', 'lxd:1']}
          a: {num_units: 1, to: ['lxd:1', '1']}
          c: {to: ['1']}
          Z: {num_units: 100001}
        machines: {'1': {series: old}}"""
    plan_df = JOBS["unit_placement_plan"](
        spark,
        tables.add(**make_deployment_tables(), bundle_docs=make_uploads(bundle=bundle)),
        out_dir,
    )
    assert collect_sorted_rows(plan_df.filter("app = 'Z'"), "unit_no", "slot_no") == [
        (unit_no, unit_no) for unit_no in range(100_001)
    ]
    assert sorted(collect_sorted_rows(plan_df.filter("app != 'Z'").drop("model"))) == [
        ("a", 0, "lxd:1", "1", "container", 0, "old"),
        ("b", 0, "lxd:1", "1", "container", 1, "old"),
        ("b", 1, "1", "1", "machine", None, "old"),
        ("b", 2, "kvm:9", "9", "unknown_machine", None, None),
        ("b", 3, "lxd:1", "1", "container", 2, "old"),
        ("b", 4, None, None, "new_machine", 100_001, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/misplaced_units")) == [
        ("m", "b", 2, "kvm:9", "9")
    ]


def test_events_with_equal_timestamps_have_deterministic_order(tables, result):
    docs = (
        (0, status_doc({"b/0": "error", "a/1": "error"})),
        (1, "cut off"),
        (3600, status_doc({"a/0": "error"})),
    )
    tables.add(**make_deployment_tables(), status_docs=make_status_docs(*docs))
    tables.add(
        action_results=make_events(
            {"ts": 0}, {"ts": 0, "exit_code": 0}, model="m", command="pkg-init"
        )
        * 2
    )
    tables.add(
        kv_log=make_events(
            {"op": "set"},
            {"op": "get"},
            first_seq=9,
            ts=0,
            model="m",
            state_key="x.result",
        )
    )
    assert sorted(
        result("deployment_timeline", "event_no", "event_kind", "seq", "subject")
    ) == [
        (1, "created", None, "r"),
        (2, "step_result", 9, "x.result"),
        (3, "command_failed", 1, "pkg-init"),
        (4, "error_began", 1, "a"),
        (5, "error_began", 1, "b"),
        (6, "error_ended", 3, "b"),
    ]


def test_machine_time_is_split_at_midnight_and_shared_among_units(tables, result):
    machines = {
        "0": ("started", "cores=8 mem=1G"),
        "1": ("started", "cores=x"),
        "2": ("down", "cores=1"),
    }
    placements = {
        "a/0": "0",
        "a/1": "0/lxd/1",
        "a/2": "0",
        "b/0": "0",
        "c/0": "2",
        "c/1": None,
    }
    doc = status_doc(
        {name: make_unit("error", machine) for name, machine in placements.items()},
        machines,
    )
    tables.add(
        status_docs=make_status_docs(
            (82_800.9, doc), (85_000, "cut off"), (93_600.5, doc)
        )
    )
    first_day = dt.date(2024, 3, 1)
    second_day = dt.date(2024, 3, 2)
    assert set(result("machine_usage_ledger")) == {
        ("m", "a", first_day, 0.75, 6.0, 768.0),
        ("m", "a", second_day, 1.5, 12.0, 1536.0),
        ("m", "b", first_day, 0.25, 2.0, 256.0),
        ("m", "b", second_day, 0.5, 4.0, 512.0),
        ("m", None, first_day, 1.0, 0.0, 0.0),
        ("m", None, second_day, 2.0, 0.0, 0.0),
    }


def test_request_parsing_matches_whole_fields_on_first_line_only(tables, result):
    timed_requests = [
        f"GET /api/{duration_ms}?x=/ 200 {duration_ms}ms more"
        for duration_ms in range(1, 22)
    ]
    untimed_requests = ["PUT /?q 599\r\n5ms", "GET // 600 5msx", "GET / 499  5ms"]
    invalid_requests = [
        "get / 200",
        " GET / 200",
        "GET / 2000",
        "GET / 200\r",
        "x\nGET / 200",
        "GET api 200",
    ]
    tables.add(
        log_lines=make_events(
            *(
                tagged(3599, message)
                for message in timed_requests + untimed_requests + invalid_requests
            )
        )
        * 2
    )
    assert result("request_log_report") == [
        ("/api", timestamp_at(0), 21, 0, 21, 11.0, 20),
        ("/", timestamp_at(0), 3, 1, 0, None, None),
    ]
