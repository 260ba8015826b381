"""Approximate jobs against exact answers: error bounds, exact small counts, heavy hitters."""

from pyspark.sql import functions as F

from loglens.operators import searchlog as S
from loglens.operators import text as X
from loglens.operators.sketches import approx_distinct, approx_distinct_per_group, heavy_hitters
from loglens.plans import searchlog, text
from loglens.sources.tables import read_table


def test_small_groups_are_exact_and_large_ones_close(spark):
    sizes = list(range(1, 101)) + [500, 3000, 4095, 20000, 60000]
    df = spark.createDataFrame([(n,) for n in sizes], "n int").select(
        F.concat(F.lit("k"), F.col("n").cast("string")).alias("keyword"),
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"),
    ).select("keyword", F.concat(F.lit("actor-"), F.col("i").cast("string")).alias("actor"))
    est = dict(approx_distinct_per_group(df, "keyword", "actor", lg_k=12).collect())
    for n in sizes:
        e = est[f"k{n}"]
        if n < 4096:
            assert e == n
        else:
            assert abs(e - n) <= 0.10 * n


def test_keyword_reach_bounds(spark, sf001):
    exact = dict(S.keyword_counts(S.good_searches(read_table(spark, sf001, "search_log"))).collect())
    est = dict(searchlog.approx_keyword_reach(spark, sf001).collect())
    assert set(est) == set(exact)
    within10 = sum(abs(est[k] - v) <= 0.10 * v for k, v in exact.items())
    assert within10 >= 0.95 * len(exact)
    assert all(abs(est[k] - v) <= 0.25 * v for k, v in exact.items())
    assert all(est[k] == v for k, v in exact.items() if v <= 100)


def test_distinct_words_and_pairs(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    exact_words = X.words(lines, "word").distinct().count()
    assert abs(text.approx_distinct_words(spark, sf001).first()[0] - exact_words) <= 0.05 * exact_words
    exact_pairs = S.distinct_searches(S.good_searches(read_table(spark, sf001, "search_log"))).count()
    assert abs(searchlog.approx_distinct_searches(spark, sf001).first()[0] - exact_pairs) <= 0.02 * exact_pairs
    assert approx_distinct(spark.range(0).select(F.col("id").cast("string").alias("v")), "v").first()[0] == 0.0


def test_heavy_hitters_on_a_skewed_key(spark):
    # One key carries a third of all rows; a few carry about 1%; the rest are rare.
    hot = [("hot",)] * 3000
    warm = [(f"w{i}",) for i in range(5) for _ in range(100)]
    edge = [("edge",)] * 88
    rare = [(f"r{i}",) for i in range(5412)]
    df = spark.createDataFrame(hot + warm + edge + rare, "keyword string").repartition(8)
    got = dict(heavy_hitters(df, "keyword", 0.01, 0.005).collect())
    assert set(got) == {"hot", "w0", "w1", "w2", "w3", "w4"}
    assert abs(got["hot"] - 3000 / 9000) < 1e-12 and abs(got["w0"] - 100 / 9000) < 1e-12


def test_hot_keyword_shares(spark, sf001):
    good = S.good_searches(read_table(spark, sf001, "search_log"))
    total = good.count()
    exact = {k: v / total for k, v in S.keyword_search_counts(good).collect()}
    got = dict(searchlog.approx_hot_keywords(spark, sf001).collect())
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.009 and abs(s - exact[k]) <= 0.001 for k, s in got.items())
