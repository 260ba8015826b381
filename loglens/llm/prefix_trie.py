"""A prefix trie over conversations: which of them begin alike, and how far.

A node stands for a sequence of turns that at least one conversation begins
with. It is named by the smallest conversation that does and by its depth, so
the nodes of one name form a chain that ends where that conversation ends.

Turns are hashed, and a sequence is known by the exclusive or of the hashes of
its turns, each taken with its place (128 bits). Conversations are first
grouped by blocks of several turns. Only where groups that enter a block
together leave it apart are their turns compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ordered import join_hot, running
from loglens.session import stored

BLOCK_TURNS = 4
IDS_AT_A_TIME = 256
NODE = ["depth", "high", "low"]


def turn_hashes(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, depth, high, low, n_bytes``: place, hash and length of text of every turn.

    Places count from 1 in order of ``turn``, nulls first; turns of one number
    stand in order of their hashes. A null role or text counts as an empty one.
    Rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    hashed = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv_id"), F.col(turn_col).alias("turn"), F.lit(1).cast("bigint").alias("depth"),
        F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), role, text).alias("low"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    return running(hashed, ["conv_id"], ["turn", "high", "low"], {"depth": F.sum}).drop("turn")


def _shared_nodes(turns: DataFrame) -> DataFrame:
    """One row per node below the root: name, members, length of its last turn, and the node above it."""
    placed = stored(turns.select(
        "conv_id", "depth", "n_bytes", F.xxhash64("depth", "high").alias("high"), F.xxhash64(F.lit(1), "depth", "low").alias("low"),
        F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")), "placed_turns")
    own = placed.groupBy("conv_id", "block").agg(F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"))
    ends = running(own.withColumns({"own_high": F.col("high"), "own_low": F.col("low")}), ["conv_id"], ["block"], {"high": F.bit_xor, "low": F.bit_xor})
    groups = stored(
        ends.groupBy("block", F.col("high").bitwiseXOR(F.col("own_high")).alias("from_high"), F.col("low").bitwiseXOR(F.col("own_low")).alias("from_low"),
                     "high", "low").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).drop("high", "low"), "turn_blocks")
    entry = ["block", "from_high", "from_low"]
    forks = groups.groupBy(*entry).agg((F.count("*") > 1).alias("forks"))
    steps = placed.join(join_hot(groups, forks, entry), ["conv_id", "block"])
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    high, low = (F.bit_xor(c).over(inside).bitwiseXOR(F.col(f"from_{c}")) for c in ("high", "low"))
    steps = stored(steps.select("conv_id", "depth", "n_convs", "n_bytes", "forks", high.alias("high"), low.alias("low"),
                                high.bitwiseXOR(F.col("high")).alias("up_high"), low.bitwiseXOR(F.col("low")).alias("up_low")), "turn_steps")
    refined = steps.where("forks").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
        F.min("up_high").alias("up_high"), F.min("up_low").alias("up_low"))
    return steps.where("not forks").drop("forks").unionByName(refined)


def _above(chains: DataFrame) -> DataFrame:
    """Leaves and saved bytes of whole subtrees, added at every node that they hang below.

    A chain hangs on a node of another one. Each round moves all sums one chain
    up, so there are as many rounds as forks on one path. Sums that meet at a
    node go on as one.
    """
    moved = stored(chains.where("parent is not null").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "subtree_sums")
    levels, up = [moved], chains.select("conv_id", F.col("depth").alias("top"), "parent")
    while not moved.isEmpty():
        whole = moved.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        moved = stored(whole.join(up, "conv_id").where("parent is not null").groupBy(F.col("parent").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")), "subtree_sums")
        levels.append(moved)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _id_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node's rows.

    The hash has to see the ids in order, so the ids of one node pass through
    one task, as joined strings, none of which is kept.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *at, ids in batch[[*NODE, "ids"]].itertuples(index=False):
                if at != node:
                    if node:
                        done.append([*node, sha.hexdigest()])
                    node, sha = at, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([[*node, sha.hexdigest()]], columns=[*NODE, "ends_sha256"])

    part = F.floor(F.col("conv_id") / IDS_AT_A_TIME)
    lists = ends.groupBy(*NODE, part.alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(digest, "depth long, high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over ``turns``, as ``turn_hashes`` gives them (places may have gaps).

    ``conversations`` lists every ``conv_id`` once, those without turns
    included. Columns: ``conv_id``, the smallest conversation that begins with
    the node, ``depth``, ``parent_conv_id`` (null at the root), ``n_convs`` that
    begin with it, ``n_children``, ``n_leaves`` below or at it, ``saved_bytes``
    that its subtree would save if shared texts were stored once, and
    ``ends_sha256`` over the conversations that end there. Without
    conversations there are no nodes.
    """
    dense = running(turns.select("conv_id", F.col("depth").alias("turn"), F.lit(1).cast("bigint").alias("depth"), "high", "low", "n_bytes"),
                    ["conv_id"], ["turn"], {"depth": F.sum}).drop("turn")
    dense = stored(dense, "numbered_turns")
    none = {c: F.lit(None).cast("bigint") for c in ("up_high", "up_low")}
    zero = {c: F.lit(0).cast("bigint") for c in ("n_bytes", *NODE)}
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").withColumns(none | zero)
    nodes = stored(_shared_nodes(dense).unionByName(root), "trie_nodes")

    tops = stored(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("end"), (F.min("depth") - 1).alias("depth"),
        F.coalesce(F.min_by("up_high", "depth"), F.lit(0)).alias("high"), F.coalesce(F.min_by("up_low", "depth"), F.lit(0)).alias("low")), "trie_chains")
    hung = join_hot(tops, nodes.select(*NODE, F.col("conv_id").alias("parent")), NODE)
    hung = stored(hung.select("conv_id", "top", "end", "parent"), "trie_chains")
    marks = hung.select("conv_id", F.col("top").alias("depth"), "parent", F.lit(0).alias("forks"), F.lit(0).alias("last")).unionByName(
        hung.select("conv_id", F.col("end").alias("depth"), F.lit(None).cast("bigint").alias("parent"), F.lit(0).alias("forks"), F.lit(1).alias("last"))).unionByName(
        hung.where("parent is not null").select(F.col("parent").alias("conv_id"), (F.col("top") - 1).alias("depth"), F.lit(None).cast("bigint").alias("parent"),
                                                F.lit(1).alias("forks"), F.lit(0).alias("last")))
    marks = marks.groupBy("conv_id", "depth").agg(F.max("parent").alias("parent"), F.sum("forks").alias("forks"), F.max("last").alias("last"))
    forks, last = (F.coalesce(c, F.lit(0)) for c in ("forks", "last"))
    nodes = stored(nodes.join(marks, ["conv_id", "depth"], "left").withColumns({
        "n_children": forks + 1 - last, "leaves": (forks + 1 - last == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}), "trie_nodes")

    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("depth"), F.max("parent").alias("parent"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = _above(stored(chains, "trie_chains")).select("conv_id", "depth", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    sums = nodes.join(below, ["conv_id", "depth"], "left").withColumns({
        "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))})
    sums = running(sums.drop("more_leaves", "more_saved"), ["conv_id"], [F.desc("depth")], {"leaves": F.sum, "saved": F.sum})

    own = dense.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor(F.xxhash64("depth", "high")).alias("high"),
                                       F.bit_xor(F.xxhash64(F.lit(1), "depth", "low")).alias("low"))
    ends = conversations.select("conv_id").join(own, "conv_id", "left").select("conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in NODE])
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))
    return sums.join(_id_lists(ends), NODE, "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", F.col("n_children").cast("bigint").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_bytes"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """``prefix_trie`` of a table of turns: ``conv_id, turn, role, text``."""
    hashed = stored(turn_hashes(turns), "turn_hashes")
    return prefix_trie(hashed, hashed.select("conv_id").distinct())
