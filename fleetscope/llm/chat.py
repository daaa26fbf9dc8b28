"""Turning reply trees into formatted conversations with a loss mask, in built-in functions only.

Paths are found by self-joins that double their reach, so a tree of depth d takes about log2(d) of
them. These carry ids and scores alone. Texts are shuffled once, to meet their tree's chosen branches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    isnotnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from fleetscope.llm.batches import sanitize_text
from fleetscope.llm.tables import materialize_table
from fleetscope.operators.joins import broadcast_if_small

# A tree with more messages and chosen turns than this is spread over many tasks.
CROWDED_TREE = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``role_start ROLE role_end``, a line break, ``TEXT turn_end`` and a line break.

    Inside roles and texts, backslashes are doubled, and the markers and the ``reserved`` strings get
    a backslash after their first character. So no text can end its turn or pose as another one.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")

    def __post_init__(self):
        for control in self.controls:
            overlaps_itself = any(
                control.endswith(control[:size]) for size in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"{control!r} needs two characters or more, no backslash, and no overlap with itself."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.controls:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``(role, text)`` of each turn of a formatted conversation, as they were given."""

        def unescaped(halves: Column) -> Column:
            return struct(
                self.unescape(halves[0]).alias("role"),
                self.unescape(halves[1]).alias("text"),
            )

        def halved(turn: Column) -> Column:
            return split(
                substr(turn, lit(len(self.role_start) + 1)),
                re.escape(f"{self.role_end}\n"),
                2,
            )

        turns = array_remove(split(formatted, re.escape(f"{self.turn_end}\n")), "")
        return transform(transform(turns, halved), unescaped)

    def read_masked(self, formatted: Column, loss_mask: Column) -> Column:
        """The texts under the loss mask of a formatted conversation, as they were given."""

        def cut_from(data: Column) -> Column:
            return transform(
                loss_mask,
                lambda span: self.unescape(
                    data.substr(
                        span.start_byte + 1, span.end_byte - span.start_byte
                    ).cast("string")
                ),
            )

        # Bound to a variable, the bytes are fetched once instead of once for each span.
        return transform(array(formatted.cast("binary")), cut_from)[0]


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` as messages, each of which replies to the one before it.

    Every row is a turn, even a repeated one. Null turns come last, and ties go by role and then by
    the ``digest`` of the text.
    """
    said = conversations.select(
        col("conv_id").alias("tree_id"), "turn", "role", "text", _text_digest()
    )
    order = Window.partitionBy("tree_id").orderBy(
        asc_nulls_last("turn"), sanitize_text("role"), "digest"
    )
    numbered = said.withColumn("message_id", row_number().over(order)).drop("turn")
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """What ``format_reply_trees`` makes of ``as_reply_chains``, without moving the texts to number the turns."""
    texts = conversations.select(col("conv_id").alias("tree_id"), "text")
    return _assemble_conversations(
        _select_path_turns(to_reply_chains(conversations), 1),
        texts,
        template,
        trained_role,
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each tree, each as one conversation.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; other columns are ignored.
    Paths rank by the mean score of their messages, then longer first, then by the leaf's id. The
    result has ``tree_id, branch`` (the rank), ``leaf_id, score, formatted`` and ``loss_mask``: the spans
    of ``formatted`` that hold the texts of ``trained_role``, in code points and in bytes, ends exclusive.

    A null role or text is empty, a null score is 0, and a null tree or message id is an id like any
    other. A message whose parent is null or unknown is a root. Messages in or below a loop of replies
    have no root and lie on no path. Of rows that share an id, the greatest by score, parent, role and
    a digest of the text counts.
    """
    digested = messages.select(
        "tree_id", "message_id", "parent_id", "role", "score", _text_digest()
    )
    return _assemble_conversations(
        _select_path_turns(digested, branches), messages, template, trained_role
    )


def _text_digest() -> Column:
    """The first 128 bits of a text's SHA-256, which stand for it until its turn is written."""
    return unhex(substring(sha2(sanitize_text("text"), 256), 1, 32)).alias("digest")


def _select_path_turns(messages: DataFrame, branches: int) -> DataFrame:
    """``(tree_id, branch, leaf_id, score, height, role, digest)`` for each message on each chosen path."""
    message = struct(
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        when(isnotnull("parent_id"), _node_key("parent_id", messages)).alias("above"),
        sanitize_text("role").alias("role"),
        "digest",
    )
    one_per_node = messages.groupBy(
        _node_key("message_id", messages).alias("node")
    ).agg(F.max(message).alias("one"))
    nodes = materialize_table(one_per_node.select("node", "one.*"), "reply-messages")
    ladder = _build_ancestor_tables(
        nodes.select("node", "score", "above", lit(1).alias("length"))
    )
    steps = _steps(_select_top_leaves(ladder[0], ladder[-1], branches), ladder[:-1])
    turns = steps.join(nodes.select("node", "role", "digest"), "node")
    return materialize_table(
        turns.select("path.*", "height", "role", "digest"), "reply-turns"
    )


def _assemble_conversations(
    turns: DataFrame, texts: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """The chosen turns, filled in from ``(tree_id, text)`` and formatted.

    One shuffle by tree serves both steps. A crowded tree is instead shuffled by text and then by
    branch, so that no task gets more of it than one conversation. The rows are the same either way.
    """
    texts = texts.select("tree_id", _text_digest(), sanitize_text("text").alias("text"))
    rows = turns.unionByName(texts, allowMissingColumns=True)
    sizes = rows.groupBy(col("tree_id").alias("crowded_id")).count()
    crowded = broadcast_if_small(
        materialize_table(
            sizes.filter(col("count") > CROWDED_TREE).drop("count"), "crowded-trees"
        )
    )
    is_crowded = col("tree_id").eqNullSafe(col("crowded_id"))

    def formatted(some: DataFrame) -> DataFrame:
        filled = some.withColumn(
            "text", F.max("text").over(Window.partitionBy("tree_id", "digest"))
        )
        return _format_turns(
            filled.filter("height IS NOT NULL"), template, trained_role
        )

    ordinary = formatted(
        rows.join(crowded, is_crowded, "left_anti").repartition("tree_id")
    )
    return ordinary.unionByName(
        formatted(rows.join(crowded, is_crowded, "left_semi").distinct())
    )


def _node_key(id_column: str, messages: DataFrame) -> Column:
    message_id = col(id_column).cast(messages.select("message_id").schema[0].dataType)
    return struct(col("tree_id").alias("tree"), message_id.alias("id"))


def _build_ancestor_tables(links: DataFrame) -> list[DataFrame]:
    """Tables 0, 1, ... of every node with its ancestor 2^n ``above``, and the score and length up to there.

    In the last one, ``above`` is null for all nodes that have a root, and the sums cover the whole path.
    """
    ladder, climbing_before = [links], None
    while (climbing := ladder[-1].filter("above IS NOT NULL").count()) not in (
        0,
        climbing_before,
    ):
        climbing_before, reached = climbing, ladder[-1]
        further = reached.select(
            col("node").alias("above"), struct("score", "above", "length").alias("up")
        )
        climbed = (
            reached.filter("above IS NOT NULL")
            .join(further, "above", "left")
            .selectExpr(
                "node",
                "score + nvl(up.score, 0) AS score",
                "up.above",
                "length + nvl(up.length, 0) AS length",
            )
        )
        ladder.append(
            materialize_table(
                reached.filter("above IS NULL").unionByName(climbed), "reply-links"
            )
        )
    return ladder


def _select_top_leaves(links: DataFrame, paths: DataFrame, branches: int) -> DataFrame:
    """The chosen leaves with their ``path``. Each task passes on only its own best few of a tree."""
    answered = (
        links.filter("above IS NOT NULL").select(col("above").alias("node")).distinct()
    )
    leaves = paths.filter("above IS NULL").join(answered, "node", "left_anti")
    mean = col("score") / col("length")
    leaves = leaves.withColumns(
        {"tree_id": col("node.tree"), "leaf_id": col("node.id"), "score": mean}
    )
    ranking = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("length"), "leaf_id"
    )
    ranked = leaves.withColumn("branch", row_number().over(ranking)).filter(
        col("branch") <= branches
    )
    return ranked.select(
        "node", struct("tree_id", "branch", "leaf_id", "score").alias("path")
    )


def _steps(leaves: DataFrame, ladder: list[DataFrame]) -> DataFrame:
    """``(path, node, height)`` for every node from a chosen leaf up to its root: long jumps first, then between."""
    steps = leaves.withColumn("height", lit(0))
    for level, rung in reversed(list(enumerate(ladder))):
        jumps = rung.filter("above IS NOT NULL").select("node", "above")
        landing = struct(
            col("above").alias("node"), (col("height") + 2**level).alias("height")
        )
        both = steps.join(jumps, "node", "left").select(
            "path", inline(array(struct("node", "height"), landing))
        )
        steps = both.filter("node IS NOT NULL")
    return steps


def _format_turns(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    ending = lit(f"{template.turn_end}\n")
    header = concat(
        lit(template.role_start),
        template.escape(col("role")),
        lit(f"{template.role_end}\n"),
    )
    body = template.escape(col("text"))
    path = ["tree_id", "branch", "leaf_id", "score"]
    turns = turns.select(
        *path, "height", "role", header.alias("header"), body.alias("body")
    )

    so_far = (
        Window.partitionBy("tree_id", "branch")
        .orderBy(desc("height"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    edges = []
    for unit, size in (("", length), ("_byte", octet_length)):
        end = (
            F.sum(size("header") + size("body") + size(ending)).over(so_far)
            - size(ending)
        ).cast("int")
        edges += [(end - size("body")).alias(f"start{unit}"), end.alias(f"end{unit}")]
    turn = struct(
        "height",
        concat("header", "body", ending).alias("text"),
        when(col("role") == trained_role, struct(*edges)).alias("span"),
    )
    in_order = sort_array(collect_list("turn"), asc=False)
    gathered = (
        turns.withColumn("turn", turn).groupBy(*path).agg(in_order.alias("turns"))
    )
    return gathered.select(
        *path,
        array_join("turns.text", "").alias("formatted"),
        array_compact("turns.span").alias("loss_mask"),
    )
