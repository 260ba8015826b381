"""Search-log parsing, de-duplication, counts, averages and the two top-k rules."""

from pyspark.sql import functions as F

from loglens.operators import searchlog as S
from loglens.operators.ranking import top_k_distinct_counts, top_words

GOLDEN = [
    "u1\t[tea]\tx",
    "u1\t[tea]\ty",
    "u2 [tea]",
    "u3\t[tea]",
    "u1\t[coffee]",
    "u2\t[coffee]",
    "u2\t[milk]",
    "u3\t[milk]",
    "u4\t[绿茶]",
    "u5\t[new york]",
]


def lines(spark, items):
    return spark.createDataFrame([("f", i, s) for i, s in enumerate(items)], "file_name string, byte_offset bigint, line string")


def test_distinct_pairs_and_counts(spark):
    good = S.good_searches(lines(spark, GOLDEN))
    assert S.distinct_searches(good).count() == 9
    counts = dict(S.keyword_counts(good).collect())
    assert counts == {"tea": 3, "coffee": 2, "milk": 2, "绿茶": 1, "ne": 1}


def test_average_length_and_label(spark):
    good = S.good_searches(lines(spark, GOLDEN))
    row = S.average_keyword_length(good).first()
    assert row["label"] == "20160731" and abs(row["avg_length"] - 33 / 9) < 1e-12
    assert S.average_keyword_length(good, "20260302").first()["label"] == "20260302"


def test_average_counts_utf16_units_and_empty_input(spark):
    good = S.good_searches(lines(spark, ["u\t[a😀]"]))
    assert S.average_keyword_length(good).first()["avg_length"] == 3.0
    assert S.average_keyword_length(S.good_searches(lines(spark, ["", "u"]))).count() == 0


def test_top_k_orders(spark):
    counts = S.keyword_counts(S.good_searches(lines(spark, GOLDEN)))
    assert [tuple(r) for r in top_words(counts, 3, key="keyword").collect()] == [(3, "tea"), (2, "milk"), (2, "coffee")]
    assert [tuple(r) for r in top_k_distinct_counts(counts, 3).collect()] == [(1, "绿茶"), (2, "milk"), (3, "tea")]


def test_rejects_and_empty_lines(spark):
    # Lines that cannot be parsed are set aside with a reason; the empty line is skipped.
    bad = ["", "u6", "u6 x", "u6 []", "   ", "\x0c\t", "u7\t[ok]"]
    rej = {r["line"]: r["reason"] for r in S.search_log_rejects(lines(spark, bad)).collect()}
    assert rej == {
        "u6": "missing_keyword",
        "u6 x": "short_keyword",
        "u6 []": "short_keyword",
        "   ": "no_fields",
        "\x0c\t": "no_fields",
    }
    assert [tuple(r) for r in S.good_searches(lines(spark, bad)).select("actor", "keyword").collect()] == [("u7", "ok")]


def test_separators_and_case(spark):
    # Vertical tab, NBSP and U+3000 stay inside fields; case and spacing are kept.
    ideo = "\u3000"
    items = ["  a\x0bb\t[Kalo]", "a\x0bb  [kalo]\x0b", f"c{ideo}d [x{ideo}y]", "e [new york]"]
    got = sorted(tuple(r) for r in S.good_searches(lines(spark, items)).select("actor", "keyword").collect())
    assert got == [("a\x0bb", "Kalo"), ("a\x0bb", "kalo]"), (f"c{ideo}d", f"x{ideo}y"), ("e", "ne")]


def test_search_and_actor_counts(spark):
    good = S.good_searches(lines(spark, GOLDEN))
    assert dict(S.keyword_search_counts(good).collect())["tea"] == 4
    assert dict(S.actor_keyword_counts(good).collect()) == {"u1": 2, "u2": 3, "u3": 2, "u4": 1, "u5": 1}
    total = S.keyword_search_counts(good).agg(F.sum("searches")).first()[0]
    assert total == len(GOLDEN)


def test_fail_mode_stops_on_a_bad_line(spark):
    import pytest
    from pyspark.errors import PySparkException

    ok = lines(spark, ["u1\t[tea]", ""])
    assert S.good_searches(ok, on_error="fail").count() == 1
    with pytest.raises(PySparkException, match="missing_keyword"):
        S.good_searches(lines(spark, ["u1\t[tea]", "u6"]), on_error="fail").select("actor").collect()


def test_keyword_reach_by_day(spark):
    from loglens.operators import searchlog as S

    # Made-up searches; nothing was logged on the 4th.
    rows = [("01", "u1", "tea"), ("01", "u1", "tea"), ("01", "u2", "tea"), ("02", "u1", "tea"), ("02", "u3", "rye"), ("05", "u1", "tea"), ("xx", "u1", "tea")]
    lines = spark.createDataFrame([(f"log/dt=2026-03-{d}/a.log", i, f"{u}\t[{k}]\t1 1\tx") for i, (d, u, k) in enumerate(rows)],
                                  "file_name string, byte_offset bigint, line string")
    got = {(str(r["day"])[-2:], r["keyword"]): (r["actors"], r["change"]) for r in S.keyword_reach_by_day(S.good_searches(lines)).collect()}
    assert got == {("01", "tea"): (2, None), ("02", "tea"): (1, -1), ("02", "rye"): (1, 1), ("05", "tea"): (1, None)}
