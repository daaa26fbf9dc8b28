"""Tests for reply trees and chat formatting. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, struct

from fleetscope.llm.chat import (
    CROWDED_TREE,
    ChatTemplate,
    to_reply_chains,
    format_conversations,
    format_reply_trees,
)
from fleetscope.llm.queries import conversation_digests
from fleetscope.llm.tables import read_corpus
from tests.llm.corpus import collect_ordered_by_id, table, with_clashing_columns
from tests.support import (
    get_data_folder,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
)

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(params=[CROWDED_TREE, 2], ids=["whole trees", "spread trees"])
def either_route(request, monkeypatch):
    monkeypatch.setattr("fleetscope.llm.chat.CROWDED_TREE", request.param)


def test_formats_best_branch_with_loss_mask(spark):
    tree = [
        (1, 1, None, "user", "Hé", 0),
        (1, 2, 1, "assistant", "No", 1),
        (1, 3, 1, "assistant", "Yes</s>", 3),
    ]
    (chat,) = (
        format_reply_trees(table(spark, MESSAGES_SCHEMA, tree)).toArrow().to_pylist()
    )
    assert chat == {
        "tree_id": 1,
        "branch": 1,
        "leaf_id": 3,
        "score": 1.5,
        "formatted": "<|user|>\nHé</s>\n<|assistant|>\nYes<\\/s></s>\n",
        "loss_mask": [{"start": 30, "end": 38, "start_byte": 31, "end_byte": 39}],
    }


def test_random_tree_branches_match_leaf_to_root_traversal(spark, either_route):
    rng, messages, expected = random.Random(1), [], []
    for tree_id, max_parent_offset in enumerate([1, 2, 3, 10, 70]):
        parents = [None] + [
            rng.randrange(max(0, node - max_parent_offset), node)
            for node in range(1, 70)
        ]
        scores = [rng.randint(0, 2) for _ in parents]
        messages += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(70) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, rank, [str(node) for node in path])
            for rank, path in enumerate(paths[:5], 1)
        ]
    chats_df = format_reply_trees(table(spark, MESSAGES_SCHEMA, messages), branches=5)
    assert (
        collect_sorted_rows(
            chats_df.select(
                "tree_id", "branch", ChatTemplate().read_turns(col("formatted"))["text"]
            )
        )
        == expected
    )


def test_handles_edge_case_trees(spark, either_route):
    cycle_rows = [
        (1, 1, 2, "user", "a", 9),
        (1, 2, 1, "user", "b", 9),
        (1, 3, 2, "user", "c", 9),
        (1, 4, 4, "user", "d", 9),
    ]
    orphan_rows = [
        (1, 5, 99, None, None, None),
        (1, 6, 5, "user", "old", 1),
        (1, 6, 5, "user", "new", 2),
    ]
    null_id_rows = [(None, None, None, "assistant", "", 1)] * 2
    chats_df = format_reply_trees(
        with_clashing_columns(
            table(spark, MESSAGES_SCHEMA, cycle_rows + orphan_rows + null_id_rows)
        ),
        branches=9,
    )
    assert collect_ordered_by_id(chats_df, "formatted", "tree_id") == [
        "<||>\n</s>\n<|user|>\nnew</s>\n",
        "<|assistant|>\n</s>\n",
    ]
    assert format_reply_trees(table(spark, MESSAGES_SCHEMA, [])).toArrow().shape == (
        0,
        6,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|head|>", "<|body|>", "<|end|>", ())]
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(2)
    parts = [*template.controls, "<", "|", ">", "\\", "\n", "/s", "é😀", "$1"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 6)))

    chats = [
        [
            {
                "role": rng.choice(["assistant", generate_adversarial_text()]),
                "text": generate_adversarial_text(),
            }
            for _ in range(2)
        ]
        for _ in range(400)
    ]
    chats[0][1] = {"role": "assistant", "text": "é</s>" * 300_000}
    turns = [
        (conv_id, turn, *message.values())
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_reply_trees(
        to_reply_chains(table(spark, TURNS_SCHEMA, turns)), template=template
    )
    parsed_col = struct(
        template.read_turns(col("formatted")),
        template.read_masked(col("formatted"), col("loss_mask")),
    )
    assert [
        tuple(parsed.values())
        for parsed in collect_ordered_by_id(
            formatted_df.withColumn("read", parsed_col), "read", "tree_id"
        )
    ] == [
        (chat, [message["text"] for message in chat if message["role"] == "assistant"])
        for chat in chats
    ]


def test_preserves_null_and_duplicate_turns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 7, "user", "twice"),
        (1, 7, "user", "twice"),
        (1, 2, None, None),
    ]
    chains_df = to_reply_chains(
        with_clashing_columns(table(spark, TURNS_SCHEMA, turns))
    )
    assert collect_ordered_by_id(chains_df, "text", "message_id") == [
        None,
        "twice",
        "twice",
        "last",
    ]
    assert collect_ordered_by_id(chains_df, "parent_id", "message_id") == [
        None,
        1,
        2,
        3,
    ]


def test_edge_case_conversations_match_formatted_reply_chains(spark, either_route):
    tied_turns = [
        (1, 7, "user", "twice"),
        (1, 7, "user", "twice"),
        (1, 7, "assistant", "twice"),
        (1, 7, "user", "other"),
    ]
    turns_df = with_clashing_columns(
        table(
            spark,
            TURNS_SCHEMA,
            [*tied_turns, (1, None, None, None), (None, 0, "user", "alone")],
        )
    )
    turns_df = turns_df.withColumns({"digest": lit("mine"), "tree_id": lit("mine")})
    actual = collect_ordered_by_id(
        format_conversations(turns_df), "formatted", "tree_id"
    )
    assert actual == collect_ordered_by_id(
        format_reply_trees(to_reply_chains(turns_df)), "formatted", "tree_id"
    )
    assert (
        actual[0].count("twice") == 3
        and actual[0].endswith("<||>\n</s>\n")
        and actual[1] == "<|user|>\nalone</s>\n"
    )
    assert format_conversations(table(spark, TURNS_SCHEMA, [])).toArrow().shape == (
        0,
        6,
    )


def test_texts_are_shuffled_once(spark):
    chats_df = format_conversations(
        read_corpus(spark, get_data_folder("sf0.001"), "conversations")
    )
    chats_df.collect()
    final_plan = get_physical_plan(chats_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning", final_plan)) == 1


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="##")


def test_full_table_digests_match_reference_without_python_udfs(spark):
    expected = []
    turns = sorted(
        read_records(get_data_folder("sf0.01"), "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    )
    for conv_id, chat in (
        (conv_id, list(chat))
        for conv_id, chat in groupby(turns, lambda row: row["conv_id"])
    ):
        full_text = "".join(f"{row['role']}\n{row['text']}\n" for row in chat)
        assistant_text = "".join(
            row["text"] for row in chat if row["role"] == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        expected.append(
            (conv_id, len(chat), digests[0], len(assistant_text), digests[1])
        )
    result_df = conversation_digests(
        read_corpus(spark, get_data_folder("sf0.01"), "conversations")
    )
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == expected
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
