"""Text-corpus jobs: tokens, word counts, top words, corpus sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.render import tuple_line
from loglens.operators import text as X
from loglens.operators.ranking import top_words
from loglens.operators.sketches import approx_distinct
from loglens.session import new_work_dir, stored
from loglens.sources.sinks import write_sequence_file, write_tuple_text
from loglens.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def run_word_count_space(lines: DataFrame, out_dir: str) -> DataFrame:
    """Single-space token counts saved as a SequenceFile (Text, IntWritable) and as ``(word,total)`` lines; returns them."""
    counts = stored(X.word_counts(lines, "space"), "word_counts")
    write_sequence_file(counts, f"{out_dir}/counts.seq")
    write_tuple_text(counts, f"{out_dir}/rendered", "word", "total")
    return counts


def run_word_count_word(lines: DataFrame, out_dir: str) -> None:
    """ASCII word-run counts written as ``(word,total)`` lines, replacing earlier output."""
    write_tuple_text(X.word_counts(lines, "word"), out_dir, "word", "total")


def run_top_words(lines: DataFrame, kind: str, out_dir: str, k: int = 10) -> DataFrame:
    """Top k words rendered as ``(total,word)`` lines; returns the ranked rows."""
    top = stored(top_words(X.word_counts(lines, kind), k).coalesce(1), "top_words").coalesce(1)
    top.select(tuple_line(F.col("total"), F.col("word")).alias("value")).write.mode("errorifexists").text(out_dir)
    return top


def _read_tuple_text(spark: SparkSession, path: str) -> DataFrame:
    # "(word,total)": the total follows the last comma; the word may hold commas.
    body = F.expr("substr(value, 2, length(value) - 2)")
    return spark.read.text(path).select(
        F.regexp_extract(body, r"^(.*),(-?[0-9]+)$", 1).alias("word"),
        F.regexp_extract(body, r"^(.*),(-?[0-9]+)$", 2).cast("bigint").alias("total"),
    )


def word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of single-space tokens, saved as a key/value SequenceFile."""
    out = new_work_dir(spark, "word_count_space")
    return run_word_count_space(_lines(spark, tables_dir), out)


def top_words_whitespace(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent white-space-separated words, rendered as ``(total,word)``."""
    return run_top_words(_lines(spark, tables_dir), "whitespace", new_work_dir(spark, "top_words_whitespace"), k)


def word_count_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive ASCII word-run counts, written as tuple text lines."""
    out = new_work_dir(spark, "word_count_word")
    run_word_count_word(_lines(spark, tables_dir), out)
    return _read_tuple_text(spark, out)


def word_count_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of tokens split at runs of white space (leading white space gives one empty token)."""
    return X.word_counts(_lines(spark, tables_dir), "whitespace")


def word_count_whitespace_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of tokens split at each single white-space character (runs give empty tokens)."""
    return X.word_counts(_lines(spark, tables_dir), "whitespace_char")


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of trimmed, lower-cased, non-blank white-space tokens."""
    return X.word_counts(_lines(spark, tables_dir), "normalized")


def top_words_word(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent ASCII word runs, rendered as ``(total,word)``."""
    return run_top_words(_lines(spark, tables_dir), "word", new_work_dir(spark, "top_words_word"), k)


def text_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences and distinct words under each of the five tokenizers."""
    return X.token_totals(_lines(spark, tables_dir))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive ASCII word-run counts per document."""
    return X.word_counts_per_file(_lines(spark, tables_dir), "word")


def render_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII word-run counts rendered as ``(word,total)`` and ``word : total`` display lines."""
    return X.render_counts(X.word_counts(_lines(spark, tables_dir), "word"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size of ASCII word runs (HLL sketch)."""
    return approx_distinct(X.words(_lines(spark, tables_dir), "word"), "word", lg_k=14, alias="words")


def tokens_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per single-space token of each line, with its position."""
    return X.token_rows(_lines(spark, tables_dir), "space")


def tokens_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per white-space-run token of each line, with its position."""
    return X.token_rows(_lines(spark, tables_dir), "whitespace")


def tokens_whitespace_char(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token split at single white-space characters, with its position."""
    return X.token_rows(_lines(spark, tables_dir), "whitespace_char")


def tokens_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lower-cased ASCII word run of each line, with its position."""
    return X.token_rows(_lines(spark, tables_dir), "word")


def tokens_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trimmed, lower-cased, non-blank white-space token, with its position."""
    return X.token_rows(_lines(spark, tables_dir), "normalized")


def document_key_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words that set each document apart from the others."""
    return X.key_terms(_lines(spark, tables_dir), k)
