"""Strict integers, control-character trimming and UTF-16 lengths."""

from pyspark.sql import functions as F

from loglens.functions.strings import strict_int, trim_control, utf16_length

CASES = {
    "5": 5,
    "+5": 5,
    "-0": 0,
    "007": 7,
    "2147483647": 2147483647,
    "-2147483648": -2147483648,
    "2147483648": None,
    "-2147483649": None,
    "": None,
    "+": None,
    "-": None,
    " 5": None,
    "5 ": None,
    "1.5": None,
    "1e2": None,
    "1_000": None,
    "٣": None,
    "0x10": None,
}


def test_strict_int(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "s string")
    got = {r[0]: r[1] for r in df.select("s", strict_int(F.col("s"))).collect()}
    assert got == CASES


def test_trim_and_utf16_length(spark):
    df = spark.createDataFrame([("\x00\t a b \x1f\x20",), ("😀a",), ("　x　",)], "s string")
    rows = df.select(trim_control(F.col("s")), utf16_length(F.col("s"))).collect()
    assert [r[0] for r in rows] == ["a b", "😀a", "　x　"]
    assert [r[1] for r in rows] == [9.0, 3.0, 3.0]
