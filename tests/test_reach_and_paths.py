"""Graph reach, spelling corrections, search paths and text import against plain Python. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict

from loglens.operators.graph import page_clustering
from loglens.operators.paths import search_paths
from loglens.operators import reach as site_structure
from loglens.operators.reach import bow_tie
from loglens.session import stored
from loglens.operators.spelling import keyword_corrections
from loglens.plans.searchlog import run_import_log_files


def reach(links, start):
    ahead, seen, todo = defaultdict(set), set(start), list(start)
    for a, b in links:
        ahead[a].add(b)
    while todo:
        for node in ahead[todo.pop()] - seen:
            seen.add(node)
            todo.append(node)
    return seen


def plain_bow_tie(nodes, links):
    turned, component = [(b, a) for a, b in links], {}
    for node in sorted(nodes):
        if node not in component:
            component |= dict.fromkeys(reach(links, [node]) & reach(turned, [node]), node)
    members = defaultdict(list)
    for node, name in component.items():
        members[name].append(node)
    core = members[min(members, key=lambda c: (-len(members[c]), c))]
    out, into = reach(links, core), reach(turned, core)
    return sorted((n, c, len(members[c]), "core" if n in core else "in" if n in into else "out" if n in out else "other") for n, c in component.items())


def check_bow_tie(spark, nodes, links):
    got = bow_tie(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame([*links, ("a", None)], "src string, dst string"))
    assert sorted(map(tuple, got.collect())) == plain_bow_tie(nodes, links)


def test_bow_tie_of_random_links(spark):
    rng = random.Random(6)
    nodes = [f"n{i}" for i in range(60)]
    check_bow_tie(spark, nodes, [(rng.choice(nodes), rng.choice(nodes)) for _ in range(75)])


def test_bow_tie_broadcasts_no_table_that_grows_with_the_graph(spark, monkeypatch):
    plans = []

    def noted(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, job)

    monkeypatch.setattr(site_structure, "stored", noted)
    monkeypatch.setattr(site_structure, "FEW_NODES", 0, raising=False)
    check_bow_tie(spark, list("abcdef"), [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("e", "f")])
    # Only the one row that names the largest component may be broadcast.
    assert sum("BroadcastExchange" in p for p in plans) == 1


def test_bow_tie_with_a_long_cycle_and_a_tie(spark):
    ring = [f"r{i:02}" for i in range(12)]
    links = [*zip(ring, ring[1:] + ring[:1]), ("in", "r03"), ("r05", "out"), ("out", "out"), ("x", "y"), ("y", "x")]
    check_bow_tie(spark, [*ring, "in", "out", "x", "y", "alone"], links)
    check_bow_tie(spark, ["a", "b", "c", "d"], [("c", "d"), ("d", "c"), ("a", "b"), ("b", "a")])


def test_clustering_without_links(spark):
    graph = spark.createDataFrame([("a", []), ("b", ["b", None, "c"])], "src string, dsts array<string>")
    assert sorted(map(tuple, page_clustering(graph).collect())) == [("a", 0, 0, 0.0), ("b", 1, 0, 0.0), ("c", 1, 0, 0.0)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_corrections_match_comparing_all_keywords(spark):
    rng, words = random.Random(7), {}
    for size in (3, 4, 6, 7, 9, 22, 23, 24, 25, 26, 27, 40, 90):
        for _ in range(3):
            word = "".join(rng.choices("abcé天🙂", k=size))
            for changes in (0, 1, 2, 2, 3):
                other = list(word)
                for _ in range(changes):
                    at = rng.randrange(len(other))
                    other[at : at + rng.randrange(2)] = rng.choice(["", "a", "天"])
                words["".join(other) or "a"] = rng.randrange(1, 6)
    expected = []
    for word, total in words.items():
        near = [(-n, d, other) for other, n in words.items() if n > total and abs(len(other) - len(word)) <= 2 and (d := edits(word, other)) <= 2 and 3 * d < len(word)]
        if near:
            fewer, distance, other = min(near)
            expected.append((word, other, distance, total, -fewer))
    assert sorted(map(tuple, keyword_corrections(spark.createDataFrame(list(words.items()), "keyword string, total long")).collect())) == sorted(expected)
    assert len(expected) > 20


def test_search_paths_need_strictly_later_searches(spark):
    at = [dt.datetime(2026, 3, 2, 8, m) for m in range(5)]
    rows = [("u1", "a", at[0]), ("u1", "b", at[1]), ("u1", "c", at[2]), ("u1", "a", at[3]), ("u2", "a", at[0]), ("u2", "b", at[0]), ("u2", "c", at[1]),
            ("u3", "a", at[1]), ("u3", "x", at[2]), ("u3", "b", at[3]), ("u3", "c", at[4])]
    got = search_paths(spark.createDataFrame(rows, "actor string, keyword string, at timestamp"))
    assert sorted(map(tuple, got.collect())) == [("a b", 2), ("a b c", 2), ("a c", 3), ("b c", 3)]
    assert search_paths(got.sparkSession.createDataFrame([], "actor string, keyword string, at timestamp")).collect() == []


def test_import_keeps_names_offsets_and_line_ends(spark, tmp_path):
    (tmp_path / "in" / "dt=2026-03-02").mkdir(parents=True)
    (tmp_path / "in" / "dt=2026-03-02" / "a b+c%2F.log").write_bytes("é x\r\n\n\ttab\rlast".encode())
    (tmp_path / "in" / "top.log").write_bytes(b"one\n")
    (tmp_path / "in" / "empty.log").write_bytes(b"")
    lines = run_import_log_files(spark, f"{tmp_path}/in", f"{tmp_path}/table")
    assert sorted(map(tuple, lines.collect())) == [("dt=2026-03-02/a b+c%2F.log", 0, "é x"), ("dt=2026-03-02/a b+c%2F.log", 6, ""),
                                                   ("dt=2026-03-02/a b+c%2F.log", 7, "\ttab"), ("dt=2026-03-02/a b+c%2F.log", 12, "last"), ("top.log", 0, "one")]
    assert spark.read.parquet(f"{tmp_path}/table").columns == ["file_name", "byte_offset", "line"]
