"""Which nodes of a directed graph reach each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordered import join_hot
from loglens.session import stored

TRIMS = 3
FEW_NODES = 10_000  # so many at most are broadcast; a broadcast passes through the driver, and there is one in every round


def reachable(links: DataFrame, start: DataFrame) -> DataFrame:
    """``node``: all nodes that links ``src, dst`` lead to from those in ``start``, themselves included.

    Each round follows the links of the nodes found in the last one, so a long
    chain takes as many rounds as it has links.
    """
    found = latest = stored(start.select("node").distinct(), "reached")
    levels = [found]
    while count := latest.count():
        latest = F.broadcast(latest) if count <= FEW_NODES else latest.hint("merge")
        ahead = links.join(latest, F.col("src") == F.col("node"), "left_semi").select(F.col("dst").alias("node")).distinct()
        latest = stored(ahead.join(reduce(DataFrame.unionByName, levels).hint("merge"), "node", "left_anti"), "reached")
        levels.append(latest)
    return reduce(DataFrame.unionByName, levels)


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _leaders(links: DataFrame) -> DataFrame:
    """``node, leader``: the best linked node that leads to each one, or itself if none is better linked."""
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("sent"), F.lit(0).alias("received")).unionAll(links.select("dst", F.lit(0), F.lit(1)))
    weight = F.least(F.sum("sent"), F.sum("received"))
    best = stored(ends.groupBy("node").agg(weight.alias("weight")).select("node", F.struct("weight", "node").alias("leader")), "leaders")
    before = None
    while (state := best.agg(F.sum(F.xxhash64("node", "leader").cast("decimal(38,0)"))).first()[0]) != before:
        before = state
        passed = links.join(best.hint("merge"), F.col("src") == F.col("node")).select(F.col("dst").alias("node"), "leader")
        best = stored(best.unionByName(passed).groupBy("node").agg(F.max("leader").alias("leader")), "leaders")
    return best.select("node", F.col("leader.node").alias("leader"))


def strong_components(links: DataFrame) -> DataFrame:
    """``node, leader`` for nodes on a cycle of links and some others; nodes with one leader all reach each other.

    Every node takes over the best linked node that leads to it. Those that lead
    back to their leader form its component. Links between nodes of different
    leaders can't lie on a cycle and are dropped with the components found; the
    rest is done again. Nodes without links in or out are trimmed first.
    """
    links, found = stored(links.where("src != dst").distinct(), "live_links"), []
    while True:
        for _ in range(TRIMS):
            links = links.join(links.select(F.col("dst").alias("src")).distinct().hint("merge"), "src", "left_semi")
            links = stored(links.join(links.select(F.col("src").alias("dst")).distinct().hint("merge"), "dst", "left_semi").select("src", "dst"), "live_links")
        leaders = stored(_leaders(links), "leaders")
        ends = [leaders.select(F.col("node").alias(end), F.col("leader").alias(f"{end}_leader")).hint("merge") for end in ("src", "dst")]
        inside = stored(links.join(ends[0], "src").join(ends[1], "dst").where("src_leader = dst_leader").select("src", "dst"), "live_links")
        back = reachable(_turned(inside), leaders.where("node = leader"))
        found.append(stored(leaders.join(back.hint("merge"), "node", "left_semi"), "components"))
        if links.isEmpty():
            return reduce(DataFrame.unionByName, found)
        done = found[-1].select("node")
        for end in ("src", "dst"):
            inside = inside.join(done.withColumnRenamed("node", end).hint("merge"), end, "left_anti")
        links = stored(inside.select("src", "dst"), "live_links")


def bow_tie(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component, size, region``: components whose nodes all reach each other, and how they lie to the largest.

    A component is named by its smallest node. The one with the most nodes, then
    the smallest name, is the ``core``; other nodes lead ``in`` to it, ``out`` of
    it, or neither (``other``). Links to or from null are ignored.
    """
    links = stored(links.select("src", "dst").where("src is not null and dst is not null"), "links")
    led = nodes.select("node").join(strong_components(links).hint("merge"), "node", "left").withColumn("leader", F.coalesce("leader", "node"))
    led = stored(led, "led_nodes")
    names = stored(led.groupBy("leader").agg(F.min("node").alias("component"), F.count("*").alias("size")), "component_names")
    largest = names.orderBy(F.desc("size"), "component").limit(1).select("leader")
    core = stored(led.join(F.broadcast(largest), "leader", "left_semi").select("node"), "core")
    flags = core.select("node", F.lit(3).alias("side")).unionAll(reachable(links, core).select("node", F.lit(1))).unionAll(
        reachable(_turned(links), core).select("node", F.lit(2))).groupBy("node").agg(F.max("side").alias("side"))
    region = F.when(F.col("side") == 3, "core").when(F.col("side") == 2, "in").when(F.col("side") == 1, "out").otherwise("other")
    return join_hot(led, names.hint("merge"), ["leader"]).join(flags.hint("merge"), "node", "left").select("node", "component", "size", region.alias("region"))
