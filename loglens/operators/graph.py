"""Link-graph operators and fixed-round PageRank.

The graph is an adjacency list ``src, dsts``: each element of ``dsts`` is one
link, so repeated links count each time and the out-degree is ``size(dsts)``.
Names compare exactly.

PageRank here keeps the classic fixed-round recurrence without normalisation:
every src starts at 1.0; each round every ranked node with links sends
``rank / out_degree`` along each link and the new ranks are
``(1 - d) + d * received`` for exactly the nodes that received something.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from loglens.operators.components import connected_components
from loglens.operators.ordered import join_hot
from loglens.session import checkpoint_root, stored


def adjacency_edges(graph: DataFrame) -> DataFrame:
    """``src, pos, dst, out_degree``: one row per link; empty lists give none."""
    return graph.select(
        "src",
        F.posexplode("dsts").alias("pos", "dst"),
        F.size("dsts").alias("out_degree"),
    ).select("src", "pos", "dst", "out_degree")


def link_in_degrees(graph: DataFrame) -> DataFrame:
    """``node, links, sources``: links received and distinct linking rows.

    The distinct count first de-duplicates (dst, src) pairs hashed on both
    columns, so hub pages that receive a large share of links do not skew it.
    """
    links = graph.select("src", F.explode("dsts").alias("node"))
    return links.groupBy("node").agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("sources")
    )


def dangling_targets(graph: DataFrame) -> DataFrame:
    """``node, links``: link targets with no adjacency row of their own.

    One aggregation over links and sources together, with no join: each link
    adds 1 to its target and each adjacency row marks its src as a source.
    Partial aggregation collapses hub targets per task before the shuffle.
    """
    links = graph.select(F.explode("dsts").alias("node"), F.lit(1).alias("link"), F.lit(False).alias("is_src"))
    sources = graph.select(F.col("src").alias("node"), F.lit(0).alias("link"), F.lit(True).alias("is_src"))
    per_node = links.unionByName(sources).groupBy("node").agg(
        F.sum("link").cast("bigint").alias("links"), F.max("is_src").alias("has_row")
    )
    return per_node.where(~F.col("has_row") & (F.col("links") > 0)).select("node", "links")


def rank_contributions(edges: DataFrame, ranks: DataFrame, chunks: DataFrame) -> DataFrame:
    """``dst, contribution``: each ranked source sends rank / out-degree along each link.

    Each rank is first fanned out to the chunks of the node's links. Both tables
    are partitioned by node, so that needs no shuffle, and the result is
    node-sized. The edges are partitioned and sorted for the second join, which
    is a merge join: it spills where memory is short.
    """
    side = ranks.join(chunks.hint("merge"), "node").hint("merge")
    cond = (edges["src"] == side["node"]) & (edges["chunk"] == side["chunk"])
    return edges.join(side, cond).select("dst", (F.col("rank") / F.col("out_degree")).alias("contribution"))


def rank_step(contributions: DataFrame, damping: float = 0.85) -> DataFrame:
    """``node, rank``: ``(1 - d) + d * sum`` for exactly the nodes that received something."""
    return contributions.groupBy(F.col("dst").alias("node")).agg(
        (F.lit(1.0 - damping) + F.lit(damping) * F.sum("contribution")).alias("rank")
    )


def link_tables(graph: DataFrame, parts: int, links_per_chunk: int) -> tuple[DataFrame, DataFrame]:
    """The persisted loop invariants of PageRank.

    ``edges (src, chunk, dst, out_degree)``, partitioned and sorted by (src,
    chunk), where a chunk holds at most ``links_per_chunk`` of a source's links,
    and ``chunks (node, chunk)``, partitioned and sorted by node.
    """
    linked = graph.where(F.size("dsts") > 0)
    edges = (
        linked.select("src", F.posexplode("dsts").alias("pos", "dst"), F.size("dsts").alias("out_degree"))
        .select("src", F.floor(F.col("pos") / links_per_chunk).cast("int").alias("chunk"), "dst", "out_degree")
        .repartition(parts, "src", "chunk").sortWithinPartitions("src", "chunk")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    last_chunk = F.floor((F.size("dsts") - 1) / links_per_chunk).cast("int")
    chunks = (
        linked.select(F.col("src").alias("node"), F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk"))
        .repartition(parts, "node").sortWithinPartitions("node")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return edges, chunks


def one_round(graph: DataFrame, damping: float = 0.85) -> DataFrame:
    """``node, rank`` after one round from rank 1.0 everywhere, sorted by node.

    Every source sends one over its out-degree, so nothing has to be joined.
    """
    sent = adjacency_edges(graph).select("dst", (1 / F.col("out_degree")).alias("contribution"))
    return rank_step(sent, damping).orderBy("node")


def pagerank(
    graph: DataFrame,
    rounds: int = 10,
    damping: float = 0.85,
    checkpoint_every: int = 3,
    sort: bool = True,
    links_per_chunk: int = 1 << 16,
) -> DataFrame:
    """``node, rank`` after a fixed number of rounds.

    The edge table is the loop invariant, built and persisted once, partitioned
    and sorted by source and chunk: every source's links are cut into chunks of
    at most ``links_per_chunk``, so a page holding a third of all links spreads
    over many tasks. Each round fans the node-sized rank table out to the chunks
    and merges it with the edges, which are never shuffled or sorted again.
    Contributions are summed with map-side partial aggregation, so hub targets
    collapse per task.

    Every ``checkpoint_every`` rounds the ranks are checkpointed to the
    session's reliable checkpoint folder, keeping the plan and lineage bounded
    and letting a lost executor resume from there.
    """
    spark = graph.sparkSession
    checkpoint_root(spark)
    edges, chunks = link_tables(graph, int(spark.conf.get("spark.sql.shuffle.partitions")), links_per_chunk)
    ranks = graph.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    try:
        for i in range(1, rounds + 1):
            ranks = rank_step(rank_contributions(edges, ranks, chunks), damping)
            if checkpoint_every and i % checkpoint_every == 0 and i < rounds:
                ranks = ranks.checkpoint(eager=True)
        ranks = ranks.checkpoint(eager=True) if rounds else ranks
    finally:
        edges.unpersist()
        chunks.unpersist()
    return ranks.orderBy("node") if sort else ranks


def number_nodes(links: DataFrame, ends: tuple[str, ...] = ("src", "dst")) -> tuple[DataFrame, DataFrame]:
    """``nodes (node, id)`` and the links with their ends replaced by these ids, both stored.

    Jobs of many rounds move and compare short numbers instead of names. Ends must not be null.
    """
    links = stored(links, "named_links")
    names = links.select(F.explode(F.array(*ends)).alias("node")).distinct()
    nodes = stored(names.withColumn("id", F.monotonically_increasing_id()), "numbered_nodes")
    for end in ends:
        ids = nodes.select(F.col("node").alias(end), F.col("id").alias("__id"))
        links = stored(join_hot(links, ids.hint("merge"), [end]).drop(end).withColumnRenamed("__id", end), "numbered_links")
    return nodes, links


def pagerank_until_stable(graph: DataFrame, tolerance: float = 0.001, damping: float = 0.85, links_per_row: int = 1 << 16) -> DataFrame:
    """``node, rank, rounds``, sorted by node, after the first round that changes no rank by ``tolerance`` or more.

    A node without a rank counts as 0. There are dozens of rounds, more on larger
    graphs, so each is a single job with one aggregation: nodes are numbered
    once, their links are kept as lists, and the old ranks travel with what the
    nodes receive, which gives the change. Nodes of more than ``links_per_row``
    links are few; their lists are cut up and spread over all tasks. Every round
    is checkpointed. Links to null lose what is sent along them.
    """
    spark = graph.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A source is linked to itself at position -1, so that those without links are numbered too.
    links = graph.select("src", F.posexplode("dsts").alias("pos", "dst"), F.size("dsts").alias("out_degree")).where("dst is not null")
    own = graph.select("src", F.lit(-1).alias("pos"), F.col("src").alias("dst"), F.size("dsts").alias("out_degree"))
    nodes, links = number_nodes(links.unionByName(own).where("src is not null"))
    row = F.floor(F.col("pos") / links_per_row).alias("row")
    lists = links.where("pos >= 0").groupBy(F.col("src").alias("id"), "out_degree", row).agg(F.collect_list("dst").alias("dsts")).drop("row")
    few = lists.where(F.col("out_degree") <= links_per_row).repartition(parts, "id").sortWithinPartitions("id").persist(StorageLevel.MEMORY_AND_DISK)
    many = lists.where(F.col("out_degree") > links_per_row).repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
    hubs = F.broadcast(many.select("id").distinct())
    ranks, rounds, change = links.where("pos < 0").select(F.col("src").alias("id"), F.lit(1.0).alias("rank")), 0, tolerance
    try:
        any_hubs = not many.isEmpty()
        while change >= tolerance:
            senders = few.join(ranks.hint("merge"), "id")
            if any_hubs:
                senders = senders.unionByName(many.join(F.broadcast(ranks.join(hubs, "id", "left_semi")), "id"))
            sent = senders.select(F.explode("dsts").alias("id"), (F.col("rank") / F.col("out_degree")).alias("sent"), F.lit(None).cast("double").alias("old"))
            kept = ranks.select("id", F.lit(None).cast("double").alias("sent"), F.col("rank").alias("old"))
            new = sent.unionAll(kept).groupBy("id").agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("sent")).alias("rank"), F.max("old").alias("old"))
            step = Observation()
            new = new.observe(step, F.max(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))).alias("change"))
            ranks, rounds = new.where("rank is not null").select("id", "rank").checkpoint(), rounds + 1
            change = step.get["change"] or 0.0
    finally:
        few.unpersist()
        many.unpersist()
    return ranks.join(nodes, "id").select("node", "rank", F.lit(rounds).alias("rounds")).orderBy("node")


def page_components(graph: DataFrame) -> DataFrame:
    """``node, component, size``: the smallest node that links lead to, whichever way they point, and how many share it.

    Nodes are all sources and all targets; one without links is a component of its own.
    """
    links = graph.select("src", F.explode("dsts").alias("dst")).where(F.col("dst").isNotNull())
    nodes = graph.select(F.col("src").alias("node")).unionAll(links.select("dst")).distinct()
    named = nodes.join(connected_components(links, "src", "dst"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    named = stored(named, "page_components")
    return join_hot(named, named.groupBy("component").agg(F.count("*").alias("size")), ["component"]).select("node", "component", "size")


def top_ranked(ranks: DataFrame, k: int = 10, tolerance: float = 1e-9) -> DataFrame:
    """The k highest ranks; ties by node ascending.

    Equal ranks summed in a different order can differ in their last bits, so
    ranks within ``tolerance`` of each other, relative to their size, are tied.
    Only the distinct rank values down to the k-th are compared one by one.
    """
    lowest = ranks.orderBy(F.desc("rank")).limit(k).agg(F.min("rank")).first()[0]
    if lowest is None:
        return ranks.select("node", "rank")
    values = ranks.where(F.col("rank") >= lowest * (1 - tolerance)).select("rank").distinct()
    downwards = Window.orderBy(F.desc("rank"))
    lower = F.coalesce(F.col("rank") < F.lag("rank").over(downwards) * (1 - tolerance), F.lit(False))
    placed = values.withColumn("lower", lower.cast("int")).withColumn("place", F.sum("lower").over(downwards))
    return ranks.join(placed, "rank").orderBy("place", "node").limit(k).select("node", "rank")


def neighbour_links(graph: DataFrame) -> DataFrame:
    """``a, b``: every two different nodes that a link joins, once, with ``a < b``."""
    links = graph.select("src", F.explode("dsts").alias("dst")).where("src != dst")
    return links.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def page_clustering(graph: DataFrame) -> DataFrame:
    """``node, neighbours, triangles, clustering``: how closely the neighbours of each node are linked with one another.

    Every link is pointed from the node with fewer neighbours to the one with
    more. Then no node has more than the root of twice the number of links
    leaving it, hubs least of all, and only links that leave the same node are
    paired to look for the third side of a triangle.
    """
    links = stored(neighbour_links(graph), "neighbour_links")
    degrees = stored(links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("neighbours")), "neighbours")
    ranked = links
    for end in ("a", "b"):
        ranked = stored(join_hot(ranked, degrees.select(F.col("node").alias(end), F.struct("neighbours", "node").alias(f"{end}_rank")), [end]), "ranked_links")
    pointed = stored(ranked.select(F.least("a_rank", "b_rank")["node"].alias("low"), F.greatest("a_rank", "b_rank").alias("high")), "pointed_links")
    pairs = pointed.join(pointed.withColumnRenamed("high", "higher"), "low").where("high < higher")
    sides = pointed.select(F.col("low").alias("second"), F.col("high.node").alias("third"))
    corners = pairs.select("low", F.col("high.node").alias("second"), F.col("higher.node").alias("third")).join(sides, ["second", "third"])
    triangles = corners.select(F.explode(F.array("low", "second", "third")).alias("node")).groupBy("node").agg(F.count("*").alias("triangles"))
    nodes = graph.select(F.col("src").alias("node")).unionAll(graph.select(F.explode("dsts"))).where("node is not null").distinct()
    count, found = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("neighbours", "triangles"))
    share = F.when(count > 1, found / (count * (count - 1) / 2)).otherwise(0.0)
    return nodes.join(degrees, "node", "left").join(triangles, "node", "left").select(
        "node", count.alias("neighbours"), found.alias("triangles"), share.alias("clustering"))
