"""Arrange conversations by their common beginnings and total up what they share.

Every distinct beginning is a node: the sequence of the first turns of one or
more conversations. A beginning is told apart by a hash over its turns and their
places, which is combined from turn to turn, so that a conversation of any
length may be cut into stretches that different tasks work on.

Totals over subtrees are rolled up by depth bands. A node adds its values only
to its ancestors in the band of ``BAND`` depths in which it lies. The nodes at
the top of the bands then form a trie of their own, ``BAND`` times less deep,
which is totalled in the same way; these completed totals are added to the
ancestors in the next band up. No node is copied more than ``BAND`` times at
once, and the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize

BAND = 16
NO_ID = -2**63  # stands for a missing conversation id, so that it joins with itself
WORD = r"[^\x20\x09-\x0D]+"


class ConversationTrie(NamedTuple):
    """``nodes``: one row per distinct beginning; ``ends``: the node at which each conversation ends.

    A node is named by its ``depth`` and the smallest ``conv_id`` that begins with it.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, keep: list[Column]) -> DataFrame:
    """``conv, place`` and the columns ``keep`` of every turn, places counted from 0 within the conversation.

    Turns are in the order of ``turn`` (null first), then of role and text. The
    table is sorted in stretches, so a long conversation is spread over tasks.
    """
    turns = turns.withColumn("conv", F.coalesce("conv_id", F.lit(NO_ID)))
    order = ["conv", "turn", "role", "text"]
    # Rows are numbered in order within a stretch, and stretches follow each other.
    ordered = materialize(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                          .select("conv", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("row"), *keep), "ordered")
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    runs = (ordered.groupBy("conv", "stretch").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    return ordered.join(runs, ["conv", "stretch"]).withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "first", "before")


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv, depth, one, two, words``: every beginning of every conversation, by its 128-bit hash, with the words of its last turn."""
    mark = lambda salt: F.xxhash64(F.lit(salt), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("words")
    placed = number_turns(turns, [mark(1).alias("one"), mark(2).alias("two"), words])
    hashed = materialize(placed.select("conv", "stretch", "place", "words", *[F.xxhash64("place", half).alias(half) for half in ("one", "two")]), "turns")
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    runs = hashed.groupBy("conv", "stretch").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    runs = runs.select("conv", "stretch", *[F.coalesce(F.bit_xor(half).over(earlier), F.lit(0)).alias(f"{half}_before") for half in ("one", "two")])
    so_far = Window.partitionBy("conv", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (hashed.select("conv", "stretch", "place", "words", *[F.bit_xor(half).over(so_far).alias(half) for half in ("one", "two")])
            .join(runs, ["conv", "stretch"])
            .select("conv", (F.col("place") + 1).alias("depth"), *[F.col(half).bitwiseXOR(F.col(f"{half}_before")).alias(half) for half in ("one", "two")], "words"))


def roll_up(values: DataFrame, above: DataFrame, band: int = BAND) -> DataFrame:
    """Sums over subtrees of all columns of ``values`` but its key ``node, depth``.

    ``above`` (``conv, depth, node``) leads from a node's conversation to the
    nodes on its way from the root.
    """
    names = [c for c in values.columns if c not in ("node", "depth")]
    way = above.select(F.col("conv").alias("_conv"), F.col("depth").alias("_depth"), F.col("node").alias("_node"), F.floor(F.col("depth") / band).alias("_band"))

    def add_above(nodes: DataFrame, nodes_band: Column) -> DataFrame:
        """Add each node's values to the nodes on its way that lie in ``nodes_band``."""
        return (nodes.join(way, (F.col("node") == F.col("_conv")) & (nodes_band == F.col("_band")) & (F.col("_depth") <= F.col("depth")))
                .groupBy(F.col("_node").alias("node"), F.col("_depth").alias("depth")).agg(*[F.sum(c).alias(c) for c in names]))

    totals = materialize(add_above(values, F.floor(F.col("depth") / band)), "band-totals")
    if (totals.agg(F.max("depth")).first()[0] or 0) < band:
        return totals
    is_top, level = F.col("depth") % band == 0, F.floor(F.col("depth") / band)
    completed = roll_up(totals.where(is_top).withColumn("depth", level), above.where(is_top).withColumn("depth", level), band)
    passed_up = add_above(completed.where("depth > 0").withColumn("depth", F.col("depth") * band), F.floor(F.col("depth") / band) - 1)
    return materialize(totals.unionByName(passed_up).groupBy("node", "depth").agg(*[F.sum(c).alias(c) for c in names]), "totals")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> ConversationTrie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    ``conversations`` (``conv_id``) may name further ones without turns; they
    end at the root. A null role or text is empty, turns that share a number are
    ordered by role and text, a repeated row is a turn of its own, and turns
    without a ``conv_id`` form one conversation. An empty table has no nodes.

    ``nodes``: ``conv_id, depth, parent_conv_id, n_convs`` (conversations that
    begin so), ``n_children, n_leaves`` (nodes without children below, itself
    included), ``saved_tokens`` (words that needn't be processed again if every
    beginning below is processed once). ``ends``: ``conv_id, node_conv_id, depth``.
    """
    begun = beginnings(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv")).distinct().select("conv", *[zero.alias(c) for c in ("depth", "one", "two", "words")])
    begun = materialize(begun.unionByName(roots), "beginnings")

    key = ["depth", "one", "two"]
    found = materialize(begun.groupBy(*key).agg(F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words")), "nodes")
    places = materialize(begun.select("conv", *key).join(found.select(*key, "node", "n_convs"), key).drop("one", "two"), "places")
    parents = places.select(F.col("conv").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = materialize(found.join(parents, ["node", "depth"], "left").select("node", "depth", "parent", "n_convs", "words"), "linked")

    children = (nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone_children")))
    nodes = nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children", "lone_children"])
    # Below a beginning that only one conversation has there is one leaf and nothing to save, so only shared ones are summed up.
    shared = nodes.where("n_convs > 1").select("node", "depth", (F.col("lone_children") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                                               ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = roll_up(shared, places.where("n_convs > 1").select("conv", "depth", "node"), band)

    shown = lambda column, name: F.nullif(F.col(column), F.lit(NO_ID)).alias(name)
    return ConversationTrie(
        nodes.join(totals, ["node", "depth"], "left")
        .select(shown("node", "conv_id"), "depth", shown("parent", "parent_conv_id"), "n_convs", "n_children",
                F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens")),
        places.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("end"))
        .select(shown("conv", "conv_id"), shown("end.node", "node_conv_id"), F.col("end.depth").alias("depth")))
