"""Graph operators and fixed-round PageRank goldens."""

import pytest

from loglens.operators import graph as G


def graph(spark, adj):
    return spark.createDataFrame(list(adj.items()), "src string, dsts array<string>")


FOUR = {"A": ["B", "C"], "B": ["A", "C"], "C": ["A", "B", "D"], "D": ["C"]}


def ranks(df):
    return {r["node"]: round(r["rank"], 6) for r in df.collect()}


def test_one_round(spark):
    assert ranks(G.pagerank(graph(spark, FOUR), rounds=1)) == {"A": 0.858333, "B": 0.858333, "C": 1.85, "D": 0.433333}


def test_ten_rounds_sorted(spark):
    df = G.pagerank(graph(spark, FOUR), rounds=10)
    assert [r["node"] for r in df.collect()] == ["A", "B", "C", "D"]
    got = ranks(df)
    assert got == {"A": 0.985024, "B": 0.985024, "C": 1.462103, "D": 0.567848}
    assert sum(got.values()) == pytest.approx(4, abs=1e-5)


def test_source_and_dead_end(spark):
    got = ranks(G.pagerank(graph(spark, {"S": ["A"], "A": ["B"], "B": ["A", "Z"]}), rounds=10))
    assert got == {"A": 0.338731, "B": 0.450226, "Z": 0.338731}


def test_repeated_links(spark):
    got = ranks(G.pagerank(graph(spark, {"A": ["B", "B", "C"], "B": ["A"], "C": ["A"]}), rounds=10))
    assert got == {"A": 1.369004, "B": 1.037331, "C": 0.593665}


def test_chain_dies_out(spark):
    g = graph(spark, {"A": ["B"], "B": ["C"]})
    assert ranks(G.pagerank(g, rounds=2)) == {"C": 1.0}
    assert G.pagerank(g, rounds=3).count() == 0


def test_edges_degrees_and_dangling(spark):
    g = graph(spark, {"a": ["b", "b", "a", "gone"], "b": [], "c": ["A"]})
    edges = [tuple(r) for r in G.adjacency_edges(g).orderBy("src", "pos").collect()]
    assert edges == [("a", 0, "b", 4), ("a", 1, "b", 4), ("a", 2, "a", 4), ("a", 3, "gone", 4), ("c", 0, "A", 1)]
    assert sorted(tuple(r) for r in G.link_in_degrees(g).collect()) == [("A", 1, 1), ("a", 1, 1), ("b", 2, 1), ("gone", 1, 1)]
    assert sorted(tuple(r) for r in G.dangling_targets(g).collect()) == [("A", 1), ("gone", 1)]


def test_top_ranked(spark):
    top = [r["node"] for r in G.top_ranked(G.pagerank(graph(spark, FOUR), rounds=10, sort=False), 3).collect()]
    assert top == ["C", "A", "B"]


def test_chunked_links_give_the_same_ranks(spark):
    # Sources whose link lists span several chunks must rank exactly as unchunked ones.
    hub = {"H": [f"n{i}" for i in range(7)] + ["H"], **{f"n{i}": ["H"] for i in range(7)}}
    for adj in (FOUR, hub, {"A": ["B", "B", "C"], "B": ["A"], "C": ["A"]}):
        g = graph(spark, adj)
        assert ranks(G.pagerank(g, rounds=10, links_per_chunk=2)) == ranks(G.pagerank(g, rounds=10))


def test_edges_are_not_reshuffled_per_round(spark):
    from pyspark.sql import functions as F

    g = graph(spark, FOUR)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges, chunks = G.link_tables(g, 8, 2)
        ranks = g.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
        two = G.rank_step(G.rank_contributions(edges, G.rank_step(G.rank_contributions(edges, ranks, chunks)), chunks))
        assert two.count() == 4
        p = two._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in p
        # The cached edges are read in place: no exchange or sort sits directly above their scan.
        lines = p.split("\n")
        for i, line in enumerate(lines):
            if "InMemoryTableScan" in line and "out_degree" in line:
                assert "Exchange" not in lines[i - 1] and "Sort [" not in lines[i - 1], p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_ranked_breaks_near_ties_by_node(spark):
    ranks = spark.createDataFrame(
        [("b", 1.0000000000000002), ("a", 1.0), ("c", 2.0), ("d", 0.5)], "node string, rank double"
    )
    assert [r["node"] for r in G.top_ranked(ranks, 3).collect()] == ["c", "a", "b"]


def test_near_ties_are_relative_to_the_rank(spark):
    ranks = spark.createDataFrame([("b", 1000.0000005), ("a", 1000.0), ("c", 999.9), ("d", 1.00000001), ("e", 1.0)], "node string, rank double")
    assert [r["node"] for r in G.top_ranked(ranks, 5).collect()] == ["a", "b", "c", "d", "e"]
    assert G.top_ranked(ranks.limit(0), 5).count() == 0


def test_one_round_equals_the_general_job(spark):
    g = graph(spark, {**FOUR, "E": [], "F": ["F", "F", "gone"]})
    assert [(r["node"], round(r["rank"], 12)) for r in G.one_round(g).collect()] == [(r["node"], round(r["rank"], 12)) for r in G.pagerank(g, rounds=1).collect()]


def test_stable_ranks_with_lists_cut_up_and_nodes_without_links(spark):
    adjacency = {**FOUR, "E": [], "F": ["A", "A", "gone"]}
    whole = G.pagerank_until_stable(graph(spark, adjacency)).collect()
    cut = G.pagerank_until_stable(graph(spark, adjacency), links_per_row=1).collect()
    ranks, rounds = dict.fromkeys(adjacency, 1.0), 0
    while True:
        sums = {}
        for node, rank in ranks.items():
            for dst in adjacency.get(node, []):
                sums[dst] = sums.get(dst, 0.0) + rank / len(adjacency[node])
        new = {node: 0.15 + 0.85 * total for node, total in sums.items()}
        change = max(abs(new.get(n, 0.0) - ranks.get(n, 0.0)) for n in {*new, *ranks})
        ranks, rounds = new, rounds + 1
        if change < 0.001:
            break
    for got in (whole, cut):
        assert [(r.node, r.rounds) for r in got] == [(n, rounds) for n in sorted(ranks)]
        assert [r.rank for r in got] == pytest.approx([ranks[n] for n in sorted(ranks)])


def test_pagerank_until_stable(spark):
    got = {r["node"]: (round(r["rank"], 6), r["rounds"]) for r in G.pagerank_until_stable(graph(spark, FOUR)).collect()}
    assert got == {"A": (0.983785, 16), "B": (0.983785, 16), "C": (1.466670, 16), "D": (0.565759, 16)}


def test_page_components(spark):
    g = graph(spark, {"b": ["a", "a"], "c": ["b"], "x": ["x"], "alone": [], "y": ["gone", None]})
    got = {r["node"]: (r["component"], r["size"]) for r in G.page_components(g).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 1), "alone": ("alone", 1), "y": ("gone", 2), "gone": ("gone", 2)}
