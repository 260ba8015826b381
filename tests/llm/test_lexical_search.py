"""Ranked word search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from loglens.llm import lexical_search


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    texts = [(i, Counter(plain_terms(t))) for i, t in docs if i is not None and plain_terms(t)]
    count, length, out = len(texts), sum(sum(c.values()) for _, c in texts), []
    for item, query in queries:
        weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in c for _, c in texts) + 1))) for t in set(plain_terms(query))}
        scored = []
        for i, c in texts:
            m = 50 + 50 * sum(c.values()) * count // length
            scored.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k]) if s < 0]
    return out


def make_docs(seed, count):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "ÉTÉ", "été", "日本", "x_1", "don't", "a b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 80)))) for i in range(count)]
    return rows + [(count, None), (count + 1, "?! "), (None, "w1 w2"), (5, rows[5][1]), (count + 2, rows[7][1]), (count + 3, "w1 " * 4000)]


def test_ranking_matches_scoring_every_document(spark):
    docs = make_docs(1, 900)
    queries = [(i, " ".join(random.Random(i).choices([t for _, t in docs[:50]], k=1))) for i in range(12)]
    queries += [(12, "w0"), (13, None), (14, "nowhere"), (15, "THE the w59 w58 日本"), (None, "w3 w4"), (12, "w0")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = lexical_search.rank_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
                                            spark.createDataFrame(queries, "item_id long, text string"), k=10)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_ranking(docs, queries, 10), key=str)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pairs_bound_tighter_than_single_terms():
    queries = lexical_search.Queries.read(["a b"])
    queries.weigh(4, 8, {0: 2, 1: 2})
    shard = lexical_search.Shard(queries, np.full(4, 2), np.arange(4), np.array([0, 0, 1, 1]), np.ones(4, int))
    single = int(shard.impacts[0].max())
    assert shard._pairs[0, 1] == single
    assert len(shard.search(queries.words[0], single + 1)[0]) == 0
    assert len(shard.search(queries.words[0], single)[0]) == 4


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, doc_id long, text string")
    assert lexical_search.rank_documents(docs, none).collect() == []
    assert lexical_search.rank_documents(none, docs.withColumnRenamed("doc_id", "item_id")).collect() == []
