"""Tests that an adversarial document cannot fail a job or affect other documents' rows. All inputs are synthetic."""

from __future__ import annotations

from fleetscope.functions.yaml_text import load_mapping
from fleetscope.jobs import JOBS
from tests.support import make_events, make_status_docs, collect_sorted_rows, status_doc

NESTING_DEPTH = 1200
DEEPLY_NESTED_YAML = "{k: " * NESTING_DEPTH + "x" + "}" * NESTING_DEPTH


def get_depth_and_leaf(value) -> tuple[int, str]:
    depth = 0
    while isinstance(value, dict):
        depth, value = depth + 1, value["k"]
    return depth, value


def test_release_values_merge_handles_deep_nesting_and_escapes_keys(
    spark, tables, out_dir
):
    path = ".".join("k" * NESTING_DEPTH)
    bodies = {
        "values-old.yaml": DEEPLY_NESTED_YAML,
        "values-new.yaml": f"{{a.b: 1, a: {{b: 2}}, 'c[\\': [{{d.e: 3}}], listed: [{DEEPLY_NESTED_YAML}]}}",
        "values.set": f"{path}=y",
    }
    tables.add(
        config_files=make_events(
            *({"file_name": name, "body": bodies[name]} for name in bodies),
            host="h",
            model="m",
        )
    )
    assert dict(
        collect_sorted_rows(
            JOBS["release_values_merge"](spark, tables, out_dir),
            "setting_path",
            "setting",
        )
    ) == {
        r"a\.b": "1",
        "a.b": "2",
        r"c\[\\[0].d\.e": "3",
        f"listed[0].{path}": "x",
        path: "y",
    }
    merged, _ = load_mapping(
        spark.read.parquet(f"{out_dir}/merged_values").first().body
    )
    assert [get_depth_and_leaf(merged), get_depth_and_leaf(merged["listed"][0])] == [
        (NESTING_DEPTH, "y"),
        (NESTING_DEPTH, "x"),
    ]


def test_client_config_merge_preserves_deeply_nested_settings(spark, tables, out_dir):
    tables.add(
        config_files=make_events(
            {
                "file_name": "config",
                "body": f"users: [{{name: u, user: {DEEPLY_NESTED_YAML}}}]",
            },
            host="h",
        )
    )
    JOBS["client_config_merge"](spark, tables, out_dir)
    merged, _ = load_mapping(
        spark.read.parquet(f"{out_dir}/merged_configs").first().body
    )
    assert get_depth_and_leaf(merged["users"][0]["user"]) == (NESTING_DEPTH, "x")


def test_json_with_trailing_text_does_not_supersede_older_valid_document(
    tables, result
):
    suffixes = ['],"x":[1', '],"x":[null', '],"":[null']
    malformed_docs = (
        (2, status_doc({"fake/0": "error"}) + suffix) for suffix in suffixes
    )
    listings = (
        {"body": body}
        for body in [
            '[{"id": "real"}]',
            *('[{"id": "fake"}]' + suffix for suffix in suffixes),
        ]
    )
    tables.add(
        status_docs=make_status_docs(
            (1, status_doc({"real/0": "active"})), *malformed_docs
        )
    )
    tables.add(listings=make_events(*listings, model="m", kind="port", layout="json"))
    assert result("status_units", "unit") == [("real/0",)]
    assert result("listing_rows", "resource_id") == [("real",)]
