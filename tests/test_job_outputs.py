"""Tests for the side outputs that jobs write, including that a rerun overwrites them."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, input_file_name

from fleetscope.functions import yaml_text
from fleetscope.jobs import JOBS
from fleetscope.plans.logs.store import read_log_store
from tests.awkward_fleet import PASSWORDS
from tests.brute_force import iter_leaves, load_mapping
from tests.support import (
    assert_same_rows,
    make_events,
    read_records,
    collect_sorted_rows,
    status_doc,
)

# Sample client config with a dummy token.
FETCHED_CONFIG = """
users: [{name: admin, user: {token: made-up, exec: {args: [a]}}}]
clusters: [{cluster: {server: nameless}}, {name: main, cluster: {server: here}}]
contexts: [{name: main, context: {namespace: n}}]
"""


@pytest.fixture
def run(spark, out_dir):
    """Provide a helper that runs a job twice into the same directory and returns its result and an output reader."""

    def run_twice(name: str, source, **options):
        JOBS[name](spark, source, out_dir, **options)
        return JOBS[name](
            spark, source, out_dir, **options
        ), lambda table: spark.read.parquet(f"{out_dir}/{table}")

    return run_twice


def json_lines(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for part_file in Path(directory).glob("part-*")
        for line in part_file.read_bytes().splitlines()
    ]


def test_health_report_exports_valid_json_for_any_app_name(run, tables, out_dir):
    app = 'we"b\\\n '
    tables.add(
        recipes=[{"recipe": "r", "required_apps": [app]}],
        deployments=[{"model": model, "recipe": "r"} for model in ("broken", "silent")],
        status_docs=make_events(
            {"doc": status_doc({f"{app}/0": "error"})},
            {"doc": "{"},
            {"doc": "{", "seq": 2},
            model="broken",
        ),
    )
    result_df, read_output = run("health_report", tables)
    error_verdict, pending_verdict = sorted(
        json_lines(f"{out_dir}/verdicts"), key=lambda record: record["model"]
    )
    assert (
        error_verdict["message"].startswith(f"Error with {app}")
        and error_verdict["returnCode"] == 1
    )
    assert pending_verdict == {
        "model": "silent",
        "message": f"{app} not quite ready yet",
        "returnCode": 0,
        "isComplete": False,
    }
    assert collect_sorted_rows(result_df, "model", "verdict") == [
        ("broken", "error"),
        ("silent", "pending"),
    ]
    assert collect_sorted_rows(read_output("unreadable_docs"), "seq", "model") == [
        (2, "broken")
    ]


def test_smoke_test_keeps_the_output_of_failing_units(run, tables):
    stdout_by_unit = {
        "web/0": "checks: 3\nstatus: completed\n",
        "web/2": "  status: completed",
    }
    tables.add(
        recipes=[{"recipe": "r", "required_apps": ["web"]}],
        deployments=[{"model": "m", "recipe": "r"}],
        status_docs=make_events(
            {
                "model": "m",
                "doc": status_doc(dict.fromkeys([*stdout_by_unit, "web/10"], "active")),
            }
        ),
        action_results=make_events(
            *(
                {"unit": unit, "stdout": stdout}
                for unit, stdout in stdout_by_unit.items()
            ),
            model="m",
            command="smoke-test",
        ),
    )
    _, read_output = run("smoke_test_verdict", tables)
    assert collect_sorted_rows(read_output("verdicts")) == [
        ("m", "fail", 3, 1, 1, "web/10")
    ]
    assert collect_sorted_rows(read_output("failing_units"), "unit", "stdout") == [
        ("web/2", "  status: completed"),
        ("web/10", None),
    ]


@pytest.mark.parametrize(
    ("name", "table", "condition"),
    [
        ("service_endpoint_report", "endpoints", "true"),
        ("scrape_config_render", "scrape_configs", "true"),
        ("artifact_store_setup", "storage_classes", "outcome = 'planned'"),
        ("artifact_store_setup", "refused", "outcome != 'planned'"),
        ("security_rule_plan", "rules_to_create", "decision = 'create'"),
        ("tenant_network_setup", "missing_routers", "decision = 'fail'"),
        ("cloud_baseline_setup", "plan", "true"),
    ],
)
def test_output_table_matches_filtered_result(run, awkward, name, table, condition):
    result_df, read_output = run(name, awkward)
    common_columns = [
        column for column in read_output(table).columns if column in result_df.columns
    ]
    assert (
        collect_sorted_rows(read_output(table), *common_columns)
        == collect_sorted_rows(result_df.filter(condition), *common_columns)
        != []
    )


def test_log_collector_wiring_writes_non_null_settings_by_app(run, awkward):
    result_df, read_output = run("log_collector_wiring", awkward)
    shippers_df = read_output("settings").filter(
        "app = 'logshipper' AND setting_name = 'ship_to'"
    )
    assert (
        collect_sorted_rows(shippers_df, "model", "setting")
        == collect_sorted_rows(
            result_df.filter("ship_to IS NOT NULL"), "model", "ship_to"
        )
        != []
    )


def test_cluster_summary_export_matches_result(run, awkward, out_dir):
    result_df, _ = run("cluster_summary_report", awkward)
    assert_same_rows(
        result_df,
        [tuple(record.values()) for record in json_lines(f"{out_dir}/report")],
    )


def test_external_network_setup_is_idempotent(spark, tables):
    tables.add(
        subnet_requests=make_events(
            {"net_name": "a"},
            {"net_name": "b"},
            model="m",
            is_external=True,
            cidr="10.5.5.0/24",
        )
    )
    steps = collect_sorted_rows(
        JOBS["external_network_setup"](spark, tables).filter("decision = 'create'"),
        "item",
        "net_name",
        "res_name",
    )
    assert [step for step in steps if step[0] == "router"] == [
        ("router", "a", "provider-router")
    ]
    created_resources = {"network": [], "subnet": [], "router": [], "port": []}
    for item, net_name, res_name in steps:
        port = {"parent_id": f"network-{net_name}", "detail": "network:router_gateway"}
        created_resources.get(item, created_resources["port"]).append(
            {"id": f"{item}-{net_name}", "name": res_name, **port}
        )
    tables.add(
        listings=make_events(
            *(
                {"kind": kind, "body": json.dumps(created_resources[kind])}
                for kind in created_resources
            ),
            model="m",
            layout="json",
        )
    )
    assert (
        collect_sorted_rows(JOBS["external_network_setup"](spark, tables), "decision")
        == [("reuse",)] * 8
    )


def test_cloud_baseline_setup_is_idempotent(spark, tables):
    recipe = {
        "recipe": "r",
        "virt": "kvm",
        "wanted": [{"kind": "keypair", "res_name": "fleet"}],
    }
    tables.add(recipes=[recipe], deployments=[{"model": "m", "recipe": "r"}])
    plan = collect_sorted_rows(
        JOBS["cloud_baseline_setup"](spark, tables), "kind", "res_name", "to_create"
    )
    listings = (
        {"kind": kind, "body": "id,name\n" + f"new,{name}\n" * count}
        for kind, name, count in plan
    )
    tables.add(listings=make_events(*listings, model="m", layout="csv"))
    assert collect_sorted_rows(
        JOBS["cloud_baseline_setup"](spark, tables), "existing", "to_create"
    ) == [(1, 0), (10, 0)]


def test_image_plan_reports_unusable_hypervisors(run, awkward):
    _, read_output = run("image_import_plan", awkward)
    assert set(
        collect_sorted_rows(read_output("unusable_hypervisors"), "detail", "problem")
    ) == {
        ('{"arch": "mips"}', "unsupported"),
        ('{"arch": "aarch64"', "unreadable"),
        (None, "unreadable"),
    }


def test_cloud_verify_writes_one_result_per_check(run, awkward):
    _, read_output = run("cloud_verify", awkward)
    check_counts_df = (
        read_output("checks").groupBy("model").agg(F.count("*"), count_if("passes"))
    )
    assert collect_sorted_rows(check_counts_df) == collect_sorted_rows(
        read_output("verdicts"), "model", "checks", "passed"
    )


def test_relabelling_accounts_for_every_target(run, awkward):
    _, read_output = run("scrape_target_relabel", awkward)
    kept_ids = collect_sorted_rows(read_output("targets"), "target_id")
    dropped_ids = collect_sorted_rows(read_output("dropped_targets"), "target_id")
    assert dropped_ids and sorted(kept_ids + dropped_ids) == [
        (row["target_id"],) for row in read_records(awkward, "scrape_targets")
    ]


def test_log_store_is_partitioned_by_day_and_level(spark, run, awkward, out_dir):
    result_df, _ = run("log_store_load", awkward)
    assert_same_rows(result_df, JOBS["parsed_log_lines"](spark, awkward))
    partition_df = read_log_store(
        spark, f"{out_dir}/store", [dt.date(2024, 3, 2)], ["TEST"]
    )
    assert all(
        "/log_day=2024-03-02/level=TEST/" in path
        for (path,) in collect_sorted_rows(partition_df.select(input_file_name()))
    )
    assert (
        collect_sorted_rows(partition_df, "seq")
        == collect_sorted_rows(
            result_df.filter("log_day = '2024-03-02' AND level = 'TEST'"), "seq"
        )
        != []
    )


def test_redaction_preserves_all_lines_without_leaking_secrets(spark, run, awkward):
    result_df, read_output = run("log_secret_redaction", awkward)
    assert read_output("masked_lines").count() == len(
        {row["seq"] for row in read_records(awkward, "log_lines")}
    )
    catalog = {
        name: spark.read.parquet(f"{awkward}/{name}.parquet")
        for name in ("deployments", "recipes")
    }
    second_pass_df = JOBS["log_secret_redaction"](
        spark, {**catalog, "log_lines": read_output("masked_lines").drop("leaks")}
    )
    assert (
        second_pass_df.join(read_output("masked_lines"), "seq")
        .filter("masked_line != line")
        .isEmpty()
    )
    assert PASSWORDS[0] not in result_df._jdf.queryExecution().toString()


def test_client_config_merge_writes_backup_and_is_idempotent(run, tables):
    existing_file = {
        "file_name": "config",
        "body": "current-context: old\nusers: [{name: m}, {name: other}]",
    }
    tables.add(
        config_files=make_events(
            existing_file,
            {"file_name": "config.new", "model": "m", "body": FETCHED_CONFIG, "ts": 61},
            host="h",
        )
    )
    result_df, read_output = run("client_config_merge", tables)
    first_settings = collect_sorted_rows(result_df, "section", "entry_name", "settings")
    assert collect_sorted_rows(read_output("backups")) == [
        ("h", "config.backup.2024-03-01T00:01:01+00:00", existing_file["body"])
    ]
    ((merged,),) = collect_sorted_rows(read_output("merged_configs"), "body")
    assert load_mapping(merged) == {
        "current-context": "m",
        "users": [
            {"name": "m", "user": {"token": "made-up", "exec": {"args": ["a"]}}},
            {"name": "other", "user": {}},
        ],
        "clusters": [{"name": "m", "cluster": {"server": "here"}}],
        "contexts": [
            {"name": "m", "context": {"namespace": "n", "cluster": "m", "user": "m"}}
        ],
    }
    tables.add(
        config_files=make_events(
            {"file_name": "config", "body": merged}, host="h", first_seq=100
        )
    )
    assert (
        collect_sorted_rows(
            run("client_config_merge", tables)[0], "section", "entry_name", "settings"
        )
        == first_settings
    )


def test_large_client_config_is_written_as_one_document_with_valid_references(
    spark, tables, out_dir
):
    entry_ids = range(17_000)
    existing_config = {
        "current-context": "x7",
        "users": [{"name": f"u{n}"} for n in entry_ids],
        "clusters": [{"name": f"c{n}"} for n in entry_ids],
        "contexts": [
            {"name": f"x{n}", "context": {"user": f"u{n}", "cluster": f"c{n}"}}
            for n in entry_ids
        ],
    }
    files = {"file_name": "config", "body": json.dumps(existing_config)}, {
        "file_name": "config.new",
        "model": "m",
        "body": "{}",
    }
    JOBS["client_config_merge"](
        spark, tables.add(config_files=make_events(*files, host="h")), out_dir
    )
    ((body,),) = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/merged_configs"), "body"
    )
    merged, _ = yaml_text.load_mapping(body)
    names_by_kind = {
        kind: {entry["name"] for entry in merged[f"{kind}s"]}
        for kind in ("user", "cluster", "context")
    }
    assert (
        len(names_by_kind["context"]) == len(entry_ids)
        and merged["current-context"] in names_by_kind["context"]
    )
    assert all(
        name in names_by_kind[kind]
        for entry in merged["contexts"]
        for kind, name in entry["context"].items()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/rejected_configs"), "reason"
    ) == [("incomplete",)]


def test_merged_release_values_round_trip(run, awkward):
    result_df, read_output = run("release_values_merge", awkward)
    parsed_rows = [
        (*release_key, *leaf)
        for *release_key, body in collect_sorted_rows(read_output("merged_values"))
        for leaf in iter_leaves(load_mapping(body))
    ]
    assert_same_rows(result_df.drop("layer"), parsed_rows)
    assert not read_output("unreadable_layers").isEmpty()
