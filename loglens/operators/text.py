"""Tokenizing and word counting over tables of text lines.

Token rules live in ``loglens.functions.tokens``. Counting explodes tokens and
aggregates with map-side partial aggregation, so very common words (``the``)
collapse to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.render import STYLES, colon_line, tuple_line
from loglens.functions.tokens import TOKENIZERS, tokenizer
from loglens.operators.ranking import top_n_per_group
from loglens.session import stored


def token_rows(lines: DataFrame, kind: str, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per token occurrence: ``*keep, pos, token`` (``pos`` 0-based)."""
    tokens = tokenizer(kind)(F.col("line"))
    return lines.select(*keep, F.posexplode(tokens).alias("pos", "token"))


def words(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(tokenizer(kind)(F.col(line_col))).alias("word"))


def word_counts(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """``word, total`` per distinct token."""
    return words(lines, kind, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def word_counts_per_file(lines: DataFrame, kind: str = "word") -> DataFrame:
    """``file_name, word, total`` per document and distinct token."""
    return (
        lines.select("file_name", F.explode(tokenizer(kind)(F.col("line"))).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def token_totals(lines: DataFrame, kinds: tuple[str, ...] = tuple(TOKENIZERS)) -> DataFrame:
    """``tokenizer, tokens, words`` for several tokenizers in one scan.

    Tokens of all tokenizers are tagged and exploded together, counted per
    (tokenizer, word), then rolled up per tokenizer: one read of the text and
    one wide shuffle instead of one per tokenizer.
    """
    def tag(kind: str):
        return lambda t: F.struct(F.lit(kind).alias("tokenizer"), t.alias("word"))

    tagged = F.concat(*[F.transform(tokenizer(k)(F.col("line")), tag(k)) for k in kinds])
    per_word = (
        lines.select(F.explode(tagged).alias("t"))
        .groupBy(F.col("t.tokenizer").alias("tokenizer"), F.col("t.word").alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_word.groupBy("tokenizer").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("words")
    )


def render_counts(counts: DataFrame) -> DataFrame:
    """``word, tuple_line, colon_line``: ``(w,n)`` and ``w : n`` display lines."""
    return counts.select(
        "word",
        tuple_line(F.col("word"), F.col("total")).alias("tuple_line"),
        colon_line(F.col("word"), F.col("total")).alias("colon_line"),
    )


def render(counts: DataFrame, style: str = "tuple", word: str = "word", total: str = "total") -> DataFrame:
    """One ``line`` per count row in a display style: ``tuple`` or ``colon``."""
    if style not in STYLES:
        raise ValueError(f"unknown style {style!r}; choose one of {sorted(STYLES)}")
    return counts.select(STYLES[style](F.col(word), F.col(total)).alias("line"))


def key_terms(lines: DataFrame, n: int = 10, kind: str = "word") -> DataFrame:
    """``file_name, word, score``: the n words that set each document apart from the others.

    A word scores its occurrences in the document times ln(documents / documents
    with the word). Ties go by word. Scores are compared by their logarithm to ten
    places, as equal ones can differ in their last bits.
    """
    counts = stored(word_counts_per_file(lines, kind), "words_per_document")
    documents = lines.select("file_name").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("documents"))
    score = F.col("total") * F.log(F.lit(float(documents)) / F.col("documents"))
    scored = counts.join(spread, "word").select("file_name", "word", score.alias("score"))
    return top_n_per_group(scored, ["file_name"], [F.desc(F.round(F.log("score"), 10)), F.col("word")], n)
