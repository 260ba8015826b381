"""From raw documents to token ids in five stages, each stored before the next begins.

    python -c "import corpus_pipeline, loglens.session as s; corpus_pipeline.run(s.build_session(), '/data/tables').show()"

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. Documents need unique ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from loglens.llm.jobs import bpe_ranks_path
from loglens.session import new_work_dir, stored
from loglens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language can't be told."""
    judged = language_id.identify(docs.withColumn("__row", F.struct(*docs.columns)), language_id.train(docs), min_lead=0.05)
    return judged.where(~F.col("ambiguous")).select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose three-word SimHash fingerprints differ in two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document has, then such sentences of eight words or more, which catches passages
    inside longer lines. A document with no text left goes."""
    lines = stored(line_dedup.remove_spans(docs, line_dedup.repeated_units(docs)).select(*docs.columns), "without_repeated_lines")
    cut = line_dedup.remove_spans(lines, line_dedup.repeated_units(lines, kind="sentence", min_words=8)).where(F.col("text").rlike(r"(?U)\S"))
    return _with_length(cut).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain ten words in a row of a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return decontamination.drop_leaking_documents(docs, leaks)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the very same text."""
    tokens = byte_bpe.BpeColumns(spark, bpe_ranks_path()).add_tokens(docs.select("doc_id", "text"))
    exact = F.col("decoded") == F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("decodes_exactly"))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_lines", drop_repeated_lines),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; results lie under the session's checkpoint folder."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
