"""Operators that find repeats and links, against brute force on small rows. All texts are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import decontamination, simhash, substring_dedup, vector_search

DOCS = "doc_id long, text string, spans int, fingerprint string"


def make_texts(seed: int, count: int = 40) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["Oak", "birch", "Élan", "x1", "the", "of", "日本", "ash-tree", "pine.", "elm,"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))) for _ in range(count)]
    shared = " ".join(rng.choice(vocabulary) for _ in range(40))
    texts[3] = texts[4] = texts[5]
    texts[6] += "\n" + shared
    texts[7] = shared + "\n" + texts[7]
    texts[8] = "ab " * 300
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return rows + [(count, None, 2, None), (count + 1, "", 2, None), (count + 2, " \n\t ", 2, None)]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_leaks_match_brute_force(spark):
    rows = make_texts(1)
    items = [(0, "pine. " + " ".join(rows[6][1].split()[-25:])), (1, rows[9][1][:200]), (2, "the OAK of"), (3, None), (4, "?!"), (5, "x1"), (2, "the OAK of")]
    docs, bench = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    leaks = decontamination.find_leaks(docs, bench)
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids or [])) for r in decontamination.measure_leaks(docs, leaks).collect()}
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            for gram in ([w] if 0 < len(w) < 10 else [w[i : i + 10] for i in range(len(w) - 9)]):
                for i in range(len(own) - len(gram) + 1):
                    if own[i : i + len(gram)] == gram:
                        hit |= set(range(i, i + len(gram)))
                        found.add(item)
        assert got[doc_id] == (len(own), len(hit), sorted(found))
        if hit:
            cut = decontamination.cut_leaked_passages(docs.where(F.col("doc_id") == doc_id), leaks)
            assert cut.columns == docs.columns
            assert words(cut.first().text) == [w for i, w in enumerate(own) if i not in hit]
    clean = {r.doc_id for r in decontamination.drop_leaking_documents(docs, leaks).collect()}
    assert clean == {i for i, (_, hit, _) in got.items() if not hit}


def test_benchmark_leaks_in_several_broadcasts_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame(make_texts(2), DOCS)
    bench = docs.where("doc_id < 12").select(F.col("doc_id").alias("item_id"), "text")
    whole = {r.doc_id: r for r in decontamination.find_leaks(docs, bench).collect()}
    monkeypatch.setattr(decontamination, "WINDOWS_PER_BROADCAST", 50)
    parts = {r.doc_id: r for r in decontamination.find_leaks(docs, bench).collect()}
    assert {k: (v.spans, sorted(v.item_ids)) for k, v in whole.items()} == {k: (v.spans, sorted(v.item_ids)) for k, v in parts.items()}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
    assert decontamination.measure_leaks(docs, decontamination.find_leaks(docs, bench.limit(0))).where("n_hit > 0").count() == 0


def test_byte_strings_removed_exactly(spark):
    rows = make_texts(3)
    docs = spark.createDataFrame(rows, DOCS)
    length = 30
    data = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    for max_group in (20000, 0):  # in one task, and counted across the cluster
        spans = substring_dedup.repeated_spans(docs, length=length, max_group=max_group)
        got = {r.doc_id: r for r in substring_dedup.remove_repeated_bytes(docs, spans).collect()}
        assert len(got) == len(rows)
        for i, d in data.items():
            gone = np.zeros(len(d), bool)
            for p in range(len(d) - length + 1):
                if seen[d[p : p + length]] > 1:
                    gone[p : p + length] = True
            assert bytes(got[i].kept) == bytes(x for x, g in zip(d, gone, strict=True) if not g)
            assert (got[i].n_removed, got[i].n_spans) == (gone.sum(), len(substring_dedup.runs(gone)[0]))
    assert substring_dedup.repeated_spans(docs.limit(0)).count() == 0


def test_interval_expansion_finds_shared_windows():
    rng = random.Random(5)
    for trial in range(40):
        strings = [bytes(rng.choice(b"ab" if trial % 2 else b"abcdef") for _ in range(rng.randrange(60))) for _ in range(8)]
        strings[1] = strings[0][5:] + strings[1]
        seen = Counter(s[i : i + 6] for s in strings for i in range(len(s) - 5))
        for s, flags in zip(strings, substring_dedup.repeated_windows(strings, 6), strict=True):
            assert flags.tolist() == [seen[s[i : i + 6]] > 1 for i in range(len(s) - 5)]


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_texts(4)
    rows += [(100 + i, rows[20][1] * 20 + f" tail{i}", 0, "x") for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS)
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs, shard_rows=16, least_sample=40).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    kept = simhash.drop_near_duplicates(docs.unionAll(docs.limit(5)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_vantage_point_shards_lose_no_pair():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    points = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) for _ in range(6)]))
    tree, linked = simhash.ShardTree(points[::2], 60), []
    for _, own, shown in tree.route(points, 2):
        both = np.concatenate([own, shown])
        root = simhash.link_close(points[both], np.arange(len(own)), np.arange(len(own), len(both)), 2)
        linked += [(both[i], both[r]) for i, r in enumerate(root) if r != i]
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    assert sum(node is None for node in tree.nodes) > 4
    assert components(range(len(points)), linked) == components(range(len(points)), list(zip(a, b, strict=True)))


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.3, (150, 6)).round(2)]
    vectors[20:60] = [vectors[20]] * 40  # ties
    rows = [(i, v, i) for i, v in enumerate(vectors)]
    rows += [(150, None, 0), (151, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (152, [float("nan")] * 6, 0), (153, [float("inf")] * 6, 0), (160, [0.5, 0.5], 0),
             (170, [0.1, 0.2], 0), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    got = {}
    for r in vector_search.top_k(table, F.col("vec_id") % 10 == 0, k=10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    cells = {i: [int(np.floor(float(np.float32(x)) * 1024)) for x in v] for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = {}
    for q in (i for i in cells if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(cells[q], v, strict=True)), i) for i, v in cells.items() if i != q and len(v) == len(cells[q]))
        want[q] = [(rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert {q: sorted(v) for q, v in got.items()} == want
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0
