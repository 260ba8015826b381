"""Link-graph jobs: edges, in-degrees, dangling targets and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import graph as G
from loglens.operators import reach
from loglens.sources.tables import read_table


def _graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_graph")


def pagerank(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Ten fixed rounds of damped rank propagation, sorted by node."""
    return G.pagerank(_graph(spark, tables_dir), rounds=rounds)


def pagerank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of rank propagation: every ranked source sends rank / out-degree along each link."""
    return G.one_round(_graph(spark, tables_dir))


def pagerank_top_nodes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-ranked nodes after ten rounds; ties by node ascending."""
    return G.top_ranked(G.pagerank(_graph(spark, tables_dir), rounds=10, sort=False), k)


def adjacency_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link with its 0-based position and the source's out-degree."""
    return G.adjacency_edges(_graph(spark, tables_dir))


def link_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links received and distinct linking sources per target node."""
    return G.link_in_degrees(_graph(spark, tables_dir))


def dangling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets with no adjacency row of their own (where rank mass is lost), with their link counts."""
    return G.dangling_targets(_graph(spark, tables_dir))


def pagerank_converged(spark: SparkSession, tables_dir: str, tolerance: float = 0.001) -> DataFrame:
    """Damped rank propagation until no rank changes by the tolerance, with the number of rounds."""
    return G.pagerank_until_stable(_graph(spark, tables_dir), tolerance)


def page_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages hang together by links, and which islands are cut off from the rest."""
    return G.page_components(_graph(spark, tables_dir))


def page_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the neighbours of each page are linked with one another, as in link farms."""
    return G.page_clustering(_graph(spark, tables_dir))


def page_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages can all reach each other, and which lead into that core or out of it."""
    links = G.adjacency_edges(_graph(spark, tables_dir)).select("src", "dst")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).unionAll(_graph(spark, tables_dir).select("src"))
    return reach.bow_tie(nodes.where("node is not null").distinct(), links)
