import random

from loglens.operators.components import connected_components


def smallest_reachable(links):
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_random_links_and_a_long_chain(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i + 1, i) for i in range(1000, 1150)]
    links = [(a, b) for a, b in links if a != b]
    rows = links + links[:9] + [(7000, 7000), (None, 3), (4, None)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_a_hub_with_most_links(spark):
    links = spark.createDataFrame([(0, i) for i in range(1, 20001)] + [(i, i + 1) for i in range(30000, 30100)], "a long, b long")
    got = {r.component: r["count"] for r in connected_components(links, "a", "b").groupBy("component").count().collect()}
    assert got == {0: 20001, 30000: 101}


def test_hubs_of_small_and_large_ids(spark):
    links = [(0, i) for i in range(1, 12001)] + [(99999, i) for i in range(12000, 24001)] + [(99999, 50000), (50001, 50000), (60000, 60001)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == smallest_reachable(links)
