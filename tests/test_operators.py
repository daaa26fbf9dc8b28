"""Tests comparing the generic operators with naive implementations, from tiny chunks to a single chunk."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, lead, row_number, struct

from fleetscope.functions.times import time_bucket_index
from fleetscope.operators import graph, ordered
from fleetscope.operators.joins import broadcast_if_small, join_skewed, semi_join_skewed
from fleetscope.operators.ordered import (
    ChunkedOrdering,
    as_of_join,
    collapse_runs,
    with_next,
    with_previous,
    with_row_number,
)
from fleetscope.operators.quantiles import exact_median
from fleetscope.operators.relabel import (
    Keep,
    LabelMap,
    Replace,
    relabel,
    rules_from_config,
)
from fleetscope.operators.similarity import find_nearest_sets, find_minhash_neighbours
from fleetscope.operators.spans import aggregate_span_events
from fleetscope.operators.waits import compute_retry_outcome, compute_sequential_wait
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_physical_plan,
    collect_sorted_rows,
)

EVENTS_SCHEMA = "key string, ts timestamp, seq bigint, value string"


@pytest.fixture(
    params=[1, 17, 10**10, None],
    ids=["seconds", "17 seconds", "one chunk", "equal ranges"],
)
def ordering(tiny_partitions, request) -> ChunkedOrdering:
    return ChunkedOrdering(
        ["key"], ["ts", "seq"], request.param and time_bucket_index("ts", request.param)
    )


def generate_random_events(seed: int, count: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    return [
        (
            rng.choice(keys),
            timestamp_at(rng.randrange(200)),
            seq,
            rng.choice(["x", "x", "y", None]),
        )
        for seq in range(count)
    ]


def test_lag_lead_and_row_number_match_unchunked_window(spark, ordering):
    events_df = spark.createDataFrame(generate_random_events(1), EVENTS_SCHEMA)
    window = Window.partitionBy("key").orderBy("ts", "seq")
    values = struct("seq", "value")
    assert collect_sorted_rows(
        with_previous(events_df, ordering, ["seq", "value"]), "seq", "previous.*"
    ) == collect_sorted_rows(
        events_df.withColumn("previous", lag(values).over(window)), "seq", "previous.*"
    )
    assert collect_sorted_rows(
        with_next(events_df, ordering, ["seq"]), "seq", "next.*"
    ) == collect_sorted_rows(events_df.select("seq", lead("seq").over(window)))
    assert_same_rows(
        with_row_number(events_df, ordering, "rank"),
        events_df.withColumn("rank", row_number().over(window)),
    )


def test_hot_key_with_identical_timestamps_is_split_into_bounded_chunks(
    spark, tiny_partitions, monkeypatch
):
    skewed_df = spark.range(8000).selectExpr(
        "'hot' AS key", "timestamp_seconds(0) AS ts", "id AS seq"
    )
    assert ChunkedOrdering.by_time("key").sized_on(skewed_df).chunk is not None
    monkeypatch.setattr(ordered, "CHUNK_ROWS", 2000)
    chunk_sizes_df = (
        ChunkedOrdering.by_time("key")
        .sized_on(skewed_df)
        .chunked(skewed_df)
        .groupBy("_chunk")
        .count()
    )
    assert max(collect_sorted_rows(chunk_sizes_df, "count")) < (2000,)


def test_as_of_join_matches_latest_fact_at_or_before_each_probe(spark, ordering):
    probes = generate_random_events(2)
    facts = generate_random_events(3, 60)
    joined_df = as_of_join(
        spark.createDataFrame(probes, EVENTS_SCHEMA),
        spark.createDataFrame(facts, EVENTS_SCHEMA),
        ordering,
        "fact",
    )
    expected = []
    for key, ts, seq, _ in probes:
        candidates = [
            fact[1:3] for fact in facts if key and fact[0] == key and fact[1] <= ts
        ]
        expected.append((seq, max(candidates)[1] if candidates else None))
    assert_same_rows(joined_df.selectExpr("seq", "fact.seq AS fact_seq"), expected)


def test_runs_are_merged_across_chunk_boundaries(spark, ordering):
    events = generate_random_events(4)
    expected = []
    for key in {event[0] for event in events}:
        history = sorted(event[1:] for event in events if event[0] == key)
        runs = [
            (value, [ts for ts, *_ in run])
            for value, run in itertools.groupby(history, lambda event: event[2])
        ]
        next_run_starts = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for run_no, ((value, timestamps), next_ts) in enumerate(
            zip(runs, next_run_starts), 1
        ):
            expected.append(
                (
                    key,
                    run_no,
                    value,
                    timestamps[0],
                    timestamps[-1],
                    next_ts,
                    len(timestamps),
                )
            )
    assert_same_rows(
        collapse_runs(spark.createDataFrame(events, EVENTS_SCHEMA), ordering, "value"),
        expected,
    )


def test_span_aggregation_uses_inclusive_bounds(spark, ordering):
    events = generate_random_events(5)
    spans = [
        (key, timestamp_at(start), timestamp_at(start + 20))
        for key in ("hot", "a", "idle")
        for start in range(-30, 220, 7)
    ]
    expected = []
    for key, start, end in spans:
        span_events = [
            event[1:3]
            for event in events
            if event[0] == key and start <= event[1] <= end
        ]
        expected.append(
            (key, start, len(span_events), max(span_events)[1] if span_events else None)
        )
    spans_df = spark.createDataFrame(
        spans, "key string, span_start timestamp, span_end timestamp"
    )
    totals_df = aggregate_span_events(
        spans_df, spark.createDataFrame(events, EVENTS_SCHEMA), ordering
    )
    assert_same_rows(
        totals_df.select("key", "span_start", "n_events", "last_event.seq"), expected
    )


def test_sequential_wait_handles_long_sequences_with_intermittent_observations(
    spark, ordering
):
    rng = random.Random(6)
    probabilities = {"steady": 0.9, "flickering": 0.3, "rare": 0.02}
    observations = [
        (key, pos, timestamp_at(second))
        for key, pos, second in itertools.product(probabilities, range(60), range(100))
        if rng.random() < probabilities[key]
    ]
    expected = []
    for key in probabilities:
        passed_at = timestamp_at(0)
        for pos in range(60):
            timestamps = [
                ts for *step_key, ts in observations if step_key == [key, pos]
            ]
            passed_at = passed_at and min(
                (ts for ts in timestamps if ts >= passed_at), default=None
            )
            expected += [(key, pos, min(timestamps), passed_at)] if timestamps else []
    observations_df = spark.createDataFrame(
        observations, "key string, pos int, ts timestamp"
    )
    assert_same_rows(compute_sequential_wait(observations_df, ordering), expected)


def test_retry_outcome_respects_retry_limit(spark):
    outcomes_by_task = {
        "last chance": "-----+-",
        "too late": "------+",
        "waiting": "--",
        "at once": "+-",
    }
    attempts = [
        (task, timestamp_at(n), n, outcome == "+", 5)
        for task, outcomes in outcomes_by_task.items()
        for n, outcome in enumerate(outcomes)
    ]
    attempts_df = spark.createDataFrame(
        attempts,
        "task string, ts timestamp, seq bigint, succeeded boolean, retries int",
    )
    assert collect_sorted_rows(
        compute_retry_outcome(attempts_df, ["task"], most_retries=10)
    ) == [
        ("at once", "succeeded", 1, timestamp_at(0)),
        ("last chance", "succeeded", 6, timestamp_at(5)),
        ("too late", "exhausted", 6, timestamp_at(5)),
        ("waiting", "pending", 2, None),
    ]


def test_median_is_exact_for_groups_larger_than_sketch_size(spark):
    rng = random.Random(7)
    groups = {
        str(size): [rng.random() for _ in range(size)]
        for size in (1, 2, 7, 60_000, 60_001)
    }
    groups["ties"] = [1.0] * 500 + [2.0] * 500
    values_df = spark.createDataFrame(
        [(key, v) for key, group in groups.items() for v in group],
        "key string, v double",
    )
    medians_df = exact_median(values_df, ["key"], "v", "median")
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


@pytest.mark.parametrize(
    "task_rows", [graph.MAX_ROWS_PER_TASK, 12], ids=["in tasks", "by joins"]
)
class TestGraphs:
    SCHEMA = "key string, node string, peer string, is_origin boolean"

    def test_nearest_origin(self, spark, task_rows):
        nodes = [("big", node, None, node in "az") for node in "abcdeyz"] + [
            ("small", "a", None, True)
        ]
        edges = [
            ("big", *edge, False)
            for edge in ("zb", "ab", "bc", "cb", "zd", "cd", "c?", "?y", "ea", "aa")
        ]
        result_df = graph.find_nearest_origin(
            spark.createDataFrame(nodes + edges, self.SCHEMA), "key", task_rows
        )
        assert collect_sorted_rows(result_df) == [
            ("big", "a", 0, "a"),
            ("big", "b", 1, "a"),
            ("big", "c", 2, "a"),
            ("big", "d", 1, "z"),
            ("big", "z", 0, "z"),
            ("small", "a", 0, "a"),
        ]

    def test_forest_roots_resolve_deep_chain_and_exclude_cycles(self, spark, task_rows):
        chain = [f"n{depth}" for depth in range(70)]
        nodes = [
            ("g", node, None, node == "n0")
            for node in [*chain, "x", "y", "tail", "self"]
        ]
        edges = [
            *itertools.pairwise(chain),
            ("x", "y"),
            ("y", "x"),
            ("y", "tail"),
            ("self", "self"),
        ]
        graph_df = spark.createDataFrame(
            nodes + [("g", *edge, False) for edge in edges], self.SCHEMA
        )
        expected = [("g", node, depth, "n0") for depth, node in enumerate(chain)]
        assert_same_rows(graph.find_forest_roots(graph_df, "key", task_rows), expected)

    def test_connected_components_of_long_shuffled_chains(self, spark, task_rows):
        nodes = random.Random(8).sample([f"n{i}" for i in range(300)], 300)
        chains = [nodes[:200], nodes[200:299], nodes[299:]]
        edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
        graph_rows = (
            [(node, None) for node in nodes] + edges + [edge[::-1] for edge in edges]
        )
        graph_df = spark.createDataFrame(
            [("g", *row, False) for row in graph_rows], self.SCHEMA
        )
        expected = [("g", node, min(chain)) for chain in chains for node in chain]
        assert_same_rows(
            graph.connected_components(graph_df, "key", task_rows), expected
        )


def test_nearest_sets_meet_similarity_guarantee_in_large_clusters(spark):
    rng = random.Random(9)
    base_sets = [set(rng.sample(range(60), size)) for size in (3, 10, 25)]
    sets = {
        set_id: {item for item in rng.choice(base_sets) if rng.random() < 0.9}
        | set(rng.sample(range(60, 120), set_id % 6))
        for set_id in range(500)
    }
    sets_df = spark.createDataFrame(
        [(n, [*items, *items]) for n, items in sets.items()],
        "id bigint, items array<bigint>",
    )
    matches = {
        set_id: (other_id, similarity)
        for set_id, other_id, similarity in collect_sorted_rows(
            find_nearest_sets(sets_df)
        )
    }

    def jaccard(left_id: int, right_id: int) -> float:
        return len(sets[left_id] & sets[right_id]) / max(
            len(sets[left_id] | sets[right_id]), 1
        )

    for set_id, (other_id, similarity) in matches.items():
        assert set_id != other_id and similarity == jaccard(set_id, other_id) >= 0.5
    for set_id in sets:
        best_score = max(
            jaccard(set_id, other_id) for other_id in sets if other_id != set_id
        )
        if best_score >= 0.7:
            assert matches[set_id][1] >= (1 if best_score == 1 else best_score - 0.1)


def test_minhash_candidates_scale_linearly_with_high_recall_on_diverse_sets(spark):
    rng = random.Random(10)
    sets = [set(rng.sample(range(200), 12)) for _ in range(1500)]
    sets += [
        set(rng.sample(sorted(items), 10)) | set(rng.sample(range(200), 2))
        for items in sets[:500]
    ]
    sets_df = spark.createDataFrame(
        [(n, list(items)) for n, items in enumerate(sets)],
        "id bigint, items array<bigint>",
    )
    assert [
        find_minhash_neighbours(sets_df.filter(f"id < {size}"), trees=4).count()
        for size in (1000, 2000)
    ] == [3996, 7996]

    actual_scores = {
        set_id: similarity
        for set_id, _, similarity in collect_sorted_rows(find_nearest_sets(sets_df))
    }
    best_scores = [
        max(
            len(left & right) / len(left | right) for right in sets if right is not left
        )
        for left in sets
    ]
    within_tolerance = [
        actual_scores.get(set_id, 0) >= score - 0.1
        for set_id, score in enumerate(best_scores)
        if score >= 0.7
    ]
    assert len(within_tolerance) >= 1000 and sum(within_tolerance) >= 0.99 * len(
        within_tolerance
    )


@pytest.mark.parametrize(
    "stub", [[], list(range(12))], ids=["base alone", "beside a smaller set"]
)
def test_nearest_sets_match_thousands_of_supersets_to_their_base(spark, stub):
    base = set(range(16))
    sets = [
        base | set(range(100 + 4 * set_id, 104 + 4 * set_id)) for set_id in range(2000)
    ] + [base, set(stub)]
    sets_df = spark.createDataFrame(
        [(n, list(items)) for n, items in enumerate(sets)],
        "id bigint, items array<bigint>",
    )
    matches = {
        set_id: (similarity, other_id)
        for set_id, other_id, similarity in collect_sorted_rows(
            find_nearest_sets(sets_df)
        )
    }
    expected = [
        max(
            (len(left & right) / len(left | right), other_id)
            for other_id, right in enumerate(sets)
            if right is not left
        )
        for left in sets[:2000]
    ]
    assert set(expected) == {(0.8, 2000)}
    assert (
        sum(matches[set_id] == match for set_id, match in enumerate(expected)) == 2000
    )


def test_nearest_sets_meet_similarity_guarantee_despite_lsh_false_negatives(
    spark, tiny_partitions
):
    rng = random.Random(11)
    base_sets = [rng.sample(range(150), rng.randint(1, 90)) for _ in range(40)]
    sets = [
        {item for item in rng.choice(base_sets) if rng.random() < 0.88}
        | set(rng.sample(range(150), 1 + set_id % 3))
        for set_id in range(600)
    ]
    # Supersets whose Jaccard similarity to their base set is exactly 0.7.
    sets += [
        {*range(200, 207), *range(start, start + 3)} for start in range(300, 390, 3)
    ] + [set(range(200, 207))]
    sets_df = spark.createDataFrame(
        [(n, list(items)) for n, items in enumerate(sets)],
        "id bigint, items array<bigint>",
    )
    matches = {
        set_id: (other_id, similarity)
        for set_id, other_id, similarity in collect_sorted_rows(
            find_nearest_sets(sets_df, trees=1)
        )
    }
    for set_id, left in enumerate(sets):
        scores = {
            other_id: len(left & right) / len(left | right)
            for other_id, right in enumerate(sets)
            if other_id != set_id
        }
        other_id, similarity = matches.get(set_id, (None, 0))
        if set_id in matches:
            assert similarity == scores[other_id] >= 0.5
        if (best_score := max(scores.values())) >= 0.7:
            assert similarity >= (1 if best_score == 1 else best_score - 0.1)


def test_joins_fall_back_to_a_shuffle_above_the_broadcast_threshold(spark):
    left_df = spark.range(1000).selectExpr("id", "IF(id < 900, 0, id) AS key")
    keys_df = spark.range(0, 1000, 50).selectExpr("id AS key")
    expected = collect_sorted_rows(left_df.join(keys_df, "key", "left_semi"))
    for limit_bytes, strategy in ((10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")):
        for joined_df in (
            semi_join_skewed(left_df, keys_df, "key", "id", limit_bytes),
            left_df.join(broadcast_if_small(keys_df, limit_bytes), "key"),
        ):
            assert strategy in get_physical_plan(joined_df)
            assert collect_sorted_rows(joined_df) == expected


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, tiny_partitions):
    facts_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "IF(id % 20 = 0, nullif(id, 20), -1) AS key"
    )
    totals_df = facts_df.groupBy("key").count()
    plain_join_df = facts_df.join(totals_df, "key", "left").select("id", "key", "count")
    skew_join_df = join_skewed(facts_df, totals_df, ["key"], "left")
    assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert [
        "skew=true" in get_physical_plan(joined_df)
        for joined_df in (plain_join_df, skew_join_df)
    ] == [False, True]


def test_relabel_rules_apply_in_order_with_anchored_regexes(spark):
    config = [
        {"action": "labelmap", "regex": "meta_(.+)"},
        {
            "source_labels": ["zone", "absent"],
            "regex": "(.+);",
            "target_label": "place",
            "replacement": "in-$1",
        },
        {"action": "keep", "source_labels": ["place"], "regex": "in-a|in-b"},
    ]
    rules = rules_from_config({"nodes": config})
    assert [type(rule) for rule in rules["nodes"]] == [LabelMap, Replace, Keep]
    targets = [
        (1, "nodes", {"meta_zone": "a", "zone": "z"}),
        (2, "nodes", {"zone": "ab"}),
        (3, "other", {"zone": None}),
    ]
    result_df = relabel(
        spark.createDataFrame(
            targets, "id int, job string, labels map<string, string>"
        ),
        rules,
    )
    assert dict(result_df.select("id", "labels").collect()) == {
        1: {"meta_zone": "a", "zone": "a", "place": "in-a"},
        2: None,
        3: {"zone": ""},
    }
    with pytest.raises(ValueError, match="Unknown relabel action"):
        rules_from_config({"nodes": [{"action": "shuffle"}]})
