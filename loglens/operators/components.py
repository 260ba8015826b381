"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root


# A node is hot if it has over a thousandth of all link ends and at least so many that one task would feel it.
HOT_SHARE = 1000
HOT_ENDS = 10_000


def _hot_nodes(ends: DataFrame, links: int) -> list:
    """The nodes with so many links that they are joined apart, fewer than ``HOT_SHARE``."""
    least = max(2 * links // HOT_SHARE, HOT_ENDS)
    if 2 * links <= least:
        return []
    return [r.high for r in ends.groupBy("high").count().where(F.col("count") > least).collect()]


def _to_smallest(pairs: DataFrame, hot: list) -> DataFrame:
    """Each pair's ``high`` with the smallest ``low`` it is paired with, beside the pair's own ``low``.

    The pairs of hot nodes stay where they are; only their few minima travel.
    """
    def smallest(of: DataFrame) -> DataFrame:
        return of.groupBy("high").agg(F.min("low").alias("root"))

    if not hot:
        return pairs.join(smallest(pairs), "high")
    is_hot = F.col("high").isin(hot)
    busy, quiet = pairs.where(is_hot), pairs.where(~is_hot)
    return busy.join(F.broadcast(smallest(busy)), "high").unionByName(quiet.join(smallest(quiet), "high"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node its links reach, for every node linked to another.

    Links have no direction; self-links, repeats and nulls change nothing.
    Every round hangs each node's neighbours under the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left.
    That takes about log(n) rounds even on long chains. The links of a node that
    a large part of all links lead to are never brought together in one task.
    Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct().checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(roots)
        before = state
        ends = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        hot = _hot_nodes(ends, state[0])
        larger = _to_smallest(ends, hot).where(F.col("low") > F.col("high"))
        larger = larger.select(F.col("low").alias("high"), F.least("root", "high").alias("low")).distinct()
        smaller = _to_smallest(larger, hot)
        edges = (
            smaller.select("high", F.col("root").alias("low"))
            .unionAll(smaller.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low")))
            .distinct().checkpoint()
        )
