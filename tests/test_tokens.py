"""Tokenizer goldens: empty and blank lines, edge white space, tabs and non-ASCII text."""

import pytest
from pyspark.sql import functions as F

from loglens.functions.tokens import TOKENIZERS

LINES = ["", "  ", " A  b ", "a\t\tB", "Für x_1, 茶"]

EXPECTED = {
    "space": [[""], [], ["", "A", "", "b"], ["a\t\tB"], ["Für", "x_1,", "茶"]],
    "whitespace": [[""], [], ["", "A", "b"], ["a", "B"], ["Für", "x_1,", "茶"]],
    "whitespace_char": [[""], [], ["", "A", "", "b"], ["a", "", "B"], ["Für", "x_1,", "茶"]],
    "word": [[], [], ["a", "b"], ["a", "b"], ["f", "r", "x_1"]],
    "normalized": [[], [], ["a", "b"], ["a", "b"], ["für", "x_1,", "茶"]],
}


@pytest.mark.parametrize("kind", sorted(TOKENIZERS))
def test_golden_lines(spark, kind):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(TOKENIZERS[kind](F.col("line"))).collect()]
    assert got == EXPECTED[kind]


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    for kind, fn in TOKENIZERS.items():
        assert df.select(F.explode(fn(F.col("line")))).count() == 0, kind


def test_odd_white_space(spark):
    # Vertical tab and form feed separate white-space tokens; NBSP and U+3000 do not.
    df = spark.createDataFrame([("a\x0bb\x0cc d　e \t",)], "line string")
    row = df.select(*[fn(F.col("line")).alias(k) for k, fn in TOKENIZERS.items()]).first().asDict()
    assert row["space"] == ["a\x0bb\x0cc d　e", "\t"]
    assert row["whitespace"] == ["a", "b", "c d　e"]
    assert row["whitespace_char"] == ["a", "b", "c d　e"]
    assert row["word"] == ["a", "b", "c", "d", "e"]
    assert row["normalized"] == ["a", "b", "c d　e"]


def test_normalized_drops_unicode_blank_pieces(spark):
    # U+3000 alone is blank (Java white space); NBSP alone is not.
    df = spark.createDataFrame([("x 　   \x01Y\x02",)], "line string")
    assert df.select(TOKENIZERS["normalized"](F.col("line"))).first()[0] == ["x", " ", "y"]


def test_full_unicode_lower_case(spark):
    df = spark.createDataFrame([("İstanbul ΣΊΣΥΦΟΣ Straße",)], "line string")
    row = df.select(TOKENIZERS["word"](F.col("line")), TOKENIZERS["normalized"](F.col("line"))).first()
    assert row[0] == ["i", "stanbul", "stra", "e"]
    assert row[1] == ["i̇stanbul", "σίσυφος", "straße"]


def test_long_line_is_tokenized_whole(spark):
    line = " ".join(["w%d" % (i % 50) for i in range(5000)]) + "   "
    df = spark.createDataFrame([(line,)], "line string")
    sizes = df.select(*[F.size(fn(F.col("line"))) for fn in TOKENIZERS.values()]).first()
    assert list(sizes) == [5000] * 5


def test_display_styles(spark):
    from loglens.operators.text import render

    counts = spark.createDataFrame([("tea", 3)], "word string, total bigint")
    got = {style: render(counts, style).first()[0] for style in ("tuple", "colon")}
    assert got == {"tuple": "(tea,3)", "colon": "tea : 3"}
