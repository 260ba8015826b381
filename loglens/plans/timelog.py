"""Timed-log jobs: counts per exact time label, report and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import paths
from loglens.operators import timelog as T
from loglens.operators.ranking import top_k
from loglens.session import new_work_dir, stored
from loglens.sources.sinks import append_once, merge_rows, read_delimited, write_delimited, read_versioned_table, replace_versioned_table
from loglens.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "time_log")


def run_time_counts(lines: DataFrame, out_dir: str) -> None:
    """Write ``time TAB total`` lines in ascending label order; bad lines aside."""
    write_delimited(T.time_counts(T.good_time_lines(lines)), f"{out_dir}/counts", sort_by=["time"])
    T.time_log_rejects(lines).write.mode("errorifexists").parquet(f"{out_dir}/rejects")


def run_time_report(spark: SparkSession, lines: DataFrame, table, out_dir: str) -> DataFrame:
    """Append ``count_time(time, total int)`` rows to ``table`` (a folder or a ``JdbcTable``).

    Bad lines go aside under ``out_dir/rejects``, in a folder per run. Every run
    appends its rows, as its last step, and returns them.
    """
    rows = T.time_counts(T.good_time_lines(lines)).select("time", F.col("total").cast("int").alias("total"))
    return append_once(rows, T.time_log_rejects(lines), table, out_dir, "time VARCHAR(64), total INT")


def time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per exact time label, written as ``time TAB total`` in label order."""
    out = new_work_dir(spark, "time_counts")
    run_time_counts(_log(spark, tables_dir), out)
    return read_delimited(spark, f"{out}/counts", ["time", "total"]).select("time", F.col("total").cast("bigint"))


def time_report(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Counts per label appended to a time-count table (by default a new one); returns the appended rows."""
    out = new_work_dir(spark, "time_report")
    appended = run_time_report(spark, _log(spark, tables_dir), table or f"{out}/count_time", out)
    return appended.select("time", F.col("total").cast("bigint"))


def busiest_times(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k labels with the most lines; ties by label descending."""
    counts = T.time_counts(T.good_time_lines(_log(spark, tables_dir)))
    return top_k(counts, [F.desc("total"), F.desc("time")], k).select("time", "total")


def run_upsert_time_counts(spark: SparkSession, lines: DataFrame, table) -> None:
    """Merge new per-label counts into ``table`` (a versioned folder or a ``JdbcTable``) atomically."""
    new_rows = T.time_counts(T.good_time_lines(lines)).select("time", F.col("total").cast("int").alias("total"))
    merge_rows(stored(new_rows, "new_time_counts"), table, "time")


def upsert_time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace count_time rows of the labels in the new counts, keep the rest, atomically."""
    table = f"{new_work_dir(spark, 'upsert_time_counts')}/count_time"
    replace_versioned_table(spark, read_table(spark, tables_dir, "count_time"), table)
    run_upsert_time_counts(spark, _log(spark, tables_dir), table)
    return read_versioned_table(spark, table)


def hourly_search_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and distinct time labels per hour of day, labels read as clock times."""
    return T.hourly_volume(T.good_time_lines(_log(spark, tables_dir)))


def search_sessions(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Each actor's searches in sessions that end after 30 minutes without one."""
    return T.search_sessions(T.timed_searches(_log(spark, tables_dir)), minutes)


def time_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the loaded time count table with the log, label by label."""
    return T.audit_time_counts(T.good_time_lines(_log(spark, tables_dir)), read_table(spark, tables_dir, "count_time"))


def search_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of keywords that many actors search in the same order."""
    return paths.search_paths(T.timed_searches(_log(spark, tables_dir), keywords=True))
