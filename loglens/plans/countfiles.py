"""Jobs over key/count files: strict top-k, validation and lenient loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import countfiles as C
from loglens.operators.ranking import top_k_distinct_counts
from loglens.session import new_work_dir
from loglens.sources.sinks import append_once, read_delimited, write_delimited
from loglens.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_lines")


def run_hot_keywords_from_counts(lines: DataFrame, out_dir: str, k: int = 100) -> None:
    """Write ``total TAB keyword`` lines in ascending total order; a bad count fails the job."""
    counts = C.parse_counts_strict(lines.where(C.under("keywords/")), "keyword")
    write_delimited(top_k_distinct_counts(counts, k, "keyword"), f"{out_dir}/top", sort_by=["total"])


def run_load(spark: SparkSession, lines: DataFrame, prefix: str, count_first: bool, key: str, table, out_dir: str) -> DataFrame:
    """Append leniently parsed rows to ``table`` (a folder or a ``JdbcTable``), one row per line.

    Lines with fewer than two fields go aside under ``out_dir/rejects``, in a
    folder per run. Every run appends its rows, as its last step, and returns them.
    """
    scoped = lines.where(C.under(prefix))
    return append_once(C.parse_counts_lenient(scoped, count_first, key), C.lenient_rejects(scoped), table, out_dir, f"{key} VARCHAR(1024), total INT")


def hot_keywords_from_counts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k greatest distinct counts of the keyword count files, one keyword each."""
    out = new_work_dir(spark, "hot_keywords_from_counts")
    run_hot_keywords_from_counts(_lines(spark, tables_dir), out, k)
    return read_delimited(spark, f"{out}/top", ["total", "keyword"]).select(
        F.col("total").cast("bigint"), "keyword"
    )


def count_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the count files that their job's parser would reject."""
    return C.count_file_rejects(_lines(spark, tables_dir))


def load_hot_keywords(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Count-first hot-keyword files loaded into a keyword table, one row per line."""
    out = new_work_dir(spark, "load_hot_keywords")
    return run_load(spark, _lines(spark, tables_dir), "hot/", True, "word", table or f"{out}/key_word", out)


def load_time_counts(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Key-first time count files loaded into a time-count table, one row per line."""
    out = new_work_dir(spark, "load_time_counts")
    return run_load(spark, _lines(spark, tables_dir), "times/", False, "time", table or f"{out}/count_time", out)
