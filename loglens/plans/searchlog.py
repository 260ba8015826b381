"""Search-log jobs: de-duplication, keyword counts, hot keywords, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import searchlog as S
from loglens.operators import spelling
from loglens.operators.ranking import top_k_distinct_counts, top_n_per_group, top_words
from loglens.operators.sketches import approx_distinct, approx_distinct_per_group, heavy_hitters
from loglens.session import new_work_dir, stored
from loglens.sources.lines import import_lines
from loglens.sources.sinks import append_once, merge_rows, read_delimited, write_delimited, read_versioned_table, replace_versioned_table
from loglens.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.good_searches(_log(spark, tables_dir))


# --- jobs with sinks -------------------------------------------------------


def run_clean_search_log(lines: DataFrame, out_dir: str) -> None:
    """Write distinct pairs as ``actor TAB keyword`` lines under ``out_dir/pairs``
    (failing if it exists); bad lines go to ``out_dir/rejects`` with file and offset."""
    write_delimited(S.distinct_searches(S.good_searches(lines)), f"{out_dir}/pairs")
    S.search_log_rejects(lines).write.mode("errorifexists").parquet(f"{out_dir}/rejects")


def run_keyword_counts(lines: DataFrame, out_dir: str) -> None:
    """Write ``keyword TAB total`` lines in ascending keyword order; rejects aside."""
    write_delimited(S.keyword_counts(S.good_searches(lines)), f"{out_dir}/counts", sort_by=["keyword"])
    S.search_log_rejects(lines).write.mode("errorifexists").parquet(f"{out_dir}/rejects")


def run_average_keyword_length(lines: DataFrame, out_dir: str, label: str = "20160731") -> None:
    write_delimited(S.average_keyword_length(S.good_searches(lines), label), f"{out_dir}/average")


def hot_keywords(lines: DataFrame, k: int = 100) -> DataFrame:
    """``total, keyword``: the k greatest distinct totals, one (greatest) keyword each."""
    return top_k_distinct_counts(S.keyword_counts(S.good_searches(lines)), k, "keyword")


def run_hot_keywords_report(spark: SparkSession, lines: DataFrame, table, out_dir: str, k: int = 100) -> DataFrame:
    """Append ``key_word(word, total int)`` rows to ``table`` (a folder or a ``JdbcTable``).

    Bad lines go aside under ``out_dir/rejects``, in a folder per run. Every run
    appends its rows (no upsert), as its last step, and returns them.
    """
    rows = hot_keywords(lines, k).select(F.col("keyword").alias("word"), F.col("total").cast("int").alias("total"))
    return append_once(rows, S.search_log_rejects(lines), table, out_dir, "word VARCHAR(1024), total INT")


# --- registered jobs -------------------------------------------------------


def clean_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines to distinct (actor, keyword) pairs, written as tab-separated text."""
    out = new_work_dir(spark, "clean_search_log")
    run_clean_search_log(_log(spark, tables_dir), out)
    return read_delimited(spark, f"{out}/pairs", ["actor", "keyword"])


def search_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty line the parser cannot take, with its reason."""
    return S.search_log_rejects(_log(spark, tables_dir))


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct actors per keyword, written as ``keyword TAB total`` in keyword order."""
    out = new_work_dir(spark, "keyword_counts")
    run_keyword_counts(_log(spark, tables_dir), out)
    return read_delimited(spark, f"{out}/counts", ["keyword", "total"]).select(
        "keyword", F.col("total").cast("bigint")
    )


def keyword_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw search volume per keyword, repeats included."""
    return S.keyword_search_counts(_good(spark, tables_dir))


def actor_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keywords per actor over the de-duplicated log."""
    return S.actor_keyword_counts(_good(spark, tables_dir))


def average_keyword_length(spark: SparkSession, tables_dir: str, label: str = "20160731") -> DataFrame:
    """Mean keyword length (UTF-16 units) over distinct pairs, written as ``label TAB avg``."""
    out = new_work_dir(spark, "average_keyword_length")
    run_average_keyword_length(_log(spark, tables_dir), out, label)
    return read_delimited(spark, f"{out}/average", ["label", "avg_length"]).select(
        "label", F.col("avg_length").cast("double")
    )


def hot_keywords_report(spark: SparkSession, tables_dir: str, k: int = 100, table: str | None = None) -> DataFrame:
    """Top k distinct totals with one keyword each, appended to a keyword table (by default a new one)."""
    out = new_work_dir(spark, "hot_keywords_report")
    appended = run_hot_keywords_report(spark, _log(spark, tables_dir), table or f"{out}/key_word", out, k)
    return appended.select(F.col("total").cast("bigint"), F.col("word").alias("keyword")).orderBy("total")


def hot_keywords_keep_ties(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Top k keywords by distinct actors; ties ordered by keyword descending."""
    counts = S.keyword_counts(_good(spark, tables_dir))
    return top_words(counts, k, key="keyword").select("keyword", "total")


def run_upsert_hot_keywords(spark: SparkSession, lines: DataFrame, table, k: int = 100) -> None:
    """Merge the hot-keyword result into ``table`` (a versioned folder or a ``JdbcTable``).

    Existing rows of the new words are replaced, all others kept, in one switch:
    a new folder version, or one database transaction.
    """
    new_rows = hot_keywords(lines, k).select(F.col("keyword").alias("word"), F.col("total").cast("int").alias("total"))
    merge_rows(stored(new_rows, "new_hot_keywords"), table, "word")


def upsert_hot_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace key_word rows of the words in the hot-keyword result, keep the rest.

    The given key_word table is copied into a versioned table folder, merged
    there as its next committed version, so the switch is atomic and rerunning
    leaves the contents unchanged.
    """
    table = f"{new_work_dir(spark, 'upsert_hot_keywords')}/key_word"
    replace_versioned_table(spark, read_table(spark, tables_dir, "key_word"), table)
    run_upsert_hot_keywords(spark, _log(spark, tables_dir), table)
    return read_versioned_table(spark, table)


def approx_keyword_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct actors per keyword (theta sketch, exact below 4,096 actors)."""
    return approx_distinct_per_group(_good(spark, tables_dir), "keyword", "actor", lg_k=12, alias="actors")


def approx_hot_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords in at least 1% of good lines, with their share."""
    return heavy_hitters(_good(spark, tables_dir).select("keyword"), "keyword", min_share=0.01, support=0.005)


def approx_distinct_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct (actor, keyword) pairs."""
    # Tabs never occur inside a field, so the tab-joined pair is an exact encoding.
    pairs = _good(spark, tables_dir).select(F.concat_ws("\t", "actor", "keyword").alias("pair"))
    return approx_distinct(pairs, "pair", lg_k=16, alias="pairs")


def daily_hot_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per log day, the k keywords with the most distinct actors; ties by keyword descending."""
    counts = S.daily_keyword_counts(_good(spark, tables_dir))
    return top_n_per_group(counts, ["day"], [F.desc("total"), F.desc("keyword")], k)


def heavy_actors(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Actors issuing at least ``min_share`` of all good searches (bots, crawlers), with their share."""
    actors = _good(spark, tables_dir).select("actor")
    return heavy_hitters(actors, "actor", min_share=min_share, support=min_share / 2)


def keyword_reach_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct actors per keyword and day over several days of logs, with the change from the day before."""
    return S.keyword_reach_by_day(S.good_searches(read_table(spark, tables_dir, "daily_log")))


def related_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords that the same actors search, with how strongly each points to the other."""
    return S.related_keywords(_good(spark, tables_dir))


def search_reach_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and distinct actors by day, site and keyword, with every subtotal and the grand total."""
    return S.reach_cube(S.good_searches(read_table(spark, tables_dir, "daily_log")))


def run_import_log_files(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Log files below ``path`` as a table of lines with file and byte position, which every log job can read."""
    return import_lines(spark, path, table or f"{new_work_dir(spark, 'import_log_files')}/lines.parquet")


def keyword_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each misspelt keyword, the better-known keyword that the searcher probably meant."""
    return spelling.keyword_corrections(S.keyword_counts(_good(spark, tables_dir)))
