"""Tests for SimHash near-duplicate clustering, validated against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from fleetscope.llm.components import label_connected_components
from fleetscope.llm.queries import near_duplicates
from fleetscope.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_fingerprint,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_ordered_by_id,
    make_documents,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support import get_data_folder, read_records, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "É é\xa0e\x1cx",
        "a b c d",
        "a\vb\fc\rd a b c",
        generate_prose(1, 70_000),
    ]
    actual = collect_ordered_by_id(
        make_documents(spark, texts).withColumn("print", simhash_fingerprint("text")),
        "print",
    )
    assert [value % 2**64 for value in actual] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("max_distance, cell_size", [(3, 512), (3, 24), (1, 8)])
def test_similarity_graph_components_match_brute_force(spark, max_distance, cell_size):
    rng = random.Random(cell_size)
    variable_bits = rng.sample(range(64), 18)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 9)))
        for _ in range(400)
    }
    for _ in range(150):
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint,
            base_fingerprint
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
            ),
        }
    fingerprints = [value - 2**63 for value in fingerprints]
    edges = collect_sorted_rows(
        link_similar_fingerprints(
            table(spark, "fingerprint long", zip(fingerprints)), max_distance, cell_size
        )
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, node) for node in range(1001, 1300)]
        + [(-1, -2), (-2, -1)]
    )
    components_df = label_connected_components(
        table(spark, "one long, other long", edges)
    )
    assert collect_sorted_rows(components_df.groupBy("label").count(), "count") == [
        (2,),
        (151,),
        (300,),
    ]


def test_handles_edge_case_rows(spark):
    text = generate_prose(1, 3000)
    other_text = generate_prose(2, 40)
    texts = [
        None,
        "",
        text + " more",
        text,
        other_text,
        other_text,
        generate_prose(3, 40),
        text,
    ]
    ids = [1, 2, 3, 4, 5, 5, 5, None]
    docs_df = with_clashing_columns(make_documents(spark, texts, ids))
    assert collect_ordered_by_id(cluster_near_duplicates(docs_df), "component_id") == [
        1,
        1,
        3,
        3,
        5,
        5,
        5,
        3,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_ordered_by_id(deduplicated_df, "doc_id") == [1, 3, 5, 5]
    assert_clashing_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(make_documents(spark, [])).toArrow().shape == (0, 2)


def test_full_table_clusters_match_brute_force(spark):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_records(get_data_folder("sf0.01"), "documents")
    }
    similar_pairs = [
        (left_id, right_id)
        for left_id, right_id in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[left_id], fingerprints[right_id]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert collect_sorted_rows(
        near_duplicates(spark, get_data_folder("sf0.01"))
    ) == collect_sorted_rows(expected)
