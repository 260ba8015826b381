"""Time labels and key/count files: strict and lenient parsing."""

import pytest
from pyspark.errors import PySparkException

from loglens.operators import countfiles as C
from loglens.operators import timelog as T


def lines(spark, items, prefix="keywords/a"):
    return spark.createDataFrame([(prefix, i, s) for i, s in enumerate(items)], "file_name string, byte_offset bigint, line string")


def test_time_labels_are_opaque(spark):
    df = lines(spark, ["00:00:01 a", "00:00:01 a", "00:00:02", "0:00:02 b", "", " \t"], "timelog/x")
    assert dict(T.time_counts(T.good_time_lines(df)).collect()) == {"00:00:01": 2, "00:00:02": 1, "0:00:02": 1}
    assert [r["line"] for r in T.time_log_rejects(df).collect()] == [" \t"]


LENIENT = {
    "a\t5": ("a", 5),
    "a\t+5": ("a", 5),
    " a \t 5 ": ("a", 5),
    "a\t1.5": ("a", 0),
    "a\t2147483648": ("a", 0),
    "a\t5\tz": ("a", 5),
}


def test_lenient_key_first(spark):
    df = lines(spark, list(LENIENT) + ["a\t", "a", ""], "times/x")
    got = [tuple(r) for r in C.parse_counts_lenient(df, False, "time").collect()]
    assert got == list(LENIENT.values())
    assert sorted(r["line"] for r in C.lenient_rejects(df).collect()) == ["", "a", "a\t"]


def test_lenient_count_first(spark):
    df = lines(spark, ["5\tx", " -7 \t y \t", "0x1\tz", "\tq"], "hot/x")
    assert [tuple(r) for r in C.parse_counts_lenient(df, True, "word").collect()] == [("x", 5), ("y", -7), ("z", 0), ("q", 0)]


def test_strict_parse_and_skips(spark):
    df = lines(spark, ["a\t5", "a\t+5", "b\t-3", "a", "", "  ", "\t"])
    assert [tuple(r) for r in C.parse_counts_strict(df).collect()] == [("a", 5), ("a", 5), ("b", -3)]


@pytest.mark.parametrize("bad", [" a \t 5 ", "a\t1.5", "a\t2147483648", "a\t5\tz", "a\t", "a\t 5"])
def test_strict_parse_fails_the_job(spark, bad):
    df = lines(spark, ["a\t5", bad])
    with pytest.raises(PySparkException):
        C.parse_counts_strict(df).select("keyword").collect()
    assert C.strict_rejects(df).count() == 1


def test_count_file_rejects_by_folder(spark):
    rows = [
        ("keywords/p", 0, "a\t5"),
        ("keywords_edited/p", 0, "a\t1.5"),
        ("keywords_edited/p", 9, "no tab"),
        ("hot/p", 0, "7"),
        ("hot/p", 3, "7\tx"),
        ("times/p", 0, "10:00:00\t\t"),
    ]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    got = sorted(tuple(r) for r in C.count_file_rejects(df).collect())
    assert got == [("hot/p", 0, "7"), ("keywords_edited/p", 0, "a\t1.5"), ("times/p", 0, "10:00:00\t\t")]


def test_folder_filter_reaches_the_scan(spark, sf0001):
    from loglens.sources.tables import read_table

    plan = read_table(spark, sf0001, "count_lines").where(C.under("hot/"))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_name,hot/)" in plan


def test_hourly_volume_reads_clock_labels(spark):
    items = ["08:05:09 a", "8:05:09 b", "08:05:09.120 c", "23:59:59 d", "24:00:00 e", "8:5:9 f", "noon g"]
    df = lines(spark, items, "timelog/x")
    got = sorted(tuple(r) for r in T.hourly_volume(T.good_time_lines(df)).collect())
    assert got == [(8, 3, 3), (23, 1, 1)]
