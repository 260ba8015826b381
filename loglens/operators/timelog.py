"""Timed log lines: counts per exact time label.

The label is field 1 of the line as opaque text; ``8:05:09``, ``08:05:09`` and
``08:05:09.120`` are three labels. Empty lines are skipped and a non-empty line
with no field is bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.fields import leading_fields, position_columns, third_field, unwrap
from loglens.operators.searchlog import log_day


def parse_time_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``time`` and ``status`` (``good``, ``empty`` or ``no_fields``)."""
    line = F.col(line_col)
    parsed = lines.select("*", leading_fields(line, two=False))
    label = F.col("_f1")
    status = F.when(line == "", "empty").when(label == "", "no_fields").otherwise("good")
    return parsed.select(*lines.columns, label.alias("time"), status.alias("status"))


def good_time_lines(lines: DataFrame) -> DataFrame:
    return parse_time_log(lines).where(F.col("status") == "good").drop("status")


def time_log_rejects(lines: DataFrame) -> DataFrame:
    parsed = parse_time_log(lines)
    return parsed.where(F.col("status") == "no_fields").select(
        *position_columns(parsed), "line", F.col("status").alias("reason")
    )


def time_counts(timed: DataFrame) -> DataFrame:
    """Lines per label, repeats included: ``time, total``."""
    return timed.groupBy("time").agg(F.count(F.lit(1)).alias("total"))


# A clock label: hour with or without its leading zero, minutes, seconds, optional fraction.
CLOCK_LABEL = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


def hourly_volume(timed: DataFrame) -> DataFrame:
    """``hour, searches, labels`` per hour of day, for labels that read as clock times.

    ``8:05:09``, ``08:05:09`` and ``08:05:09.120`` all fall in hour 8; labels
    that are not clock times are left out (``time_counts`` still lists them).
    """
    label = F.col("time")
    hour = F.when(label.rlike(CLOCK_LABEL), F.regexp_extract(label, CLOCK_LABEL, 1).cast("int"))
    return (
        timed.select(hour.alias("hour"), "time")
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("time").alias("labels"))
    )


SEARCH_TIME = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def timed_searches(lines: DataFrame, keywords: bool = False) -> DataFrame:
    """``actor, at`` (UTC) of each line with a clock time and an actor in a file of a ``dt=YYYY-MM-DD`` folder.

    With ``keywords`` also ``keyword``, for lines that have one.
    """
    fields = lines.select(log_day().alias("day"), leading_fields(F.col("line")), third_field(F.col("line")).alias("_f3")).where("_f2 != ''")
    keyword = [unwrap(F.col("_f3")).alias("keyword")] if keywords else []
    fields = fields.where(F.length("_f3") >= 3) if keywords else fields
    dated = F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.col("_f1").rlike(SEARCH_TIME)
    at = F.when(dated, F.concat("day", F.lit(" "), "_f1", F.lit("Z")).try_cast("timestamp"))
    return fields.select(F.col("_f2").alias("actor"), at.alias("at"), *keyword).where("at is not null")


def search_sessions(searches: DataFrame, minutes: int = 30) -> DataFrame:
    """``actor, session_start, session_end, searches``: runs of an actor's searches at most ``minutes`` apart.

    Searches within one clock interval of that length always share a session.
    They are reduced to one row before the shuffle, so an actor with a huge
    number of searches brings only as many rows as there are intervals.
    """
    blocks = searches.groupBy("actor", F.window("at", f"{minutes} minutes").alias("block")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    by_time = Window.partitionBy("actor").orderBy("first")
    opens = F.coalesce(F.col("first") > F.lag("last").over(by_time) + F.expr(f"INTERVAL {minutes} MINUTES"), F.lit(True))
    numbered = blocks.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(by_time))
    return numbered.groupBy("actor", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("searches")).drop("session")


def audit_time_counts(timed: DataFrame, loaded: DataFrame) -> DataFrame:
    """``time, log_total, table_rows, table_total, status``: a loaded count table against the log it should reflect.

    One row per label of either. Both are counted in one aggregation, without a join.
    """
    logged = timed.select("time", F.lit(1).alias("lines"), F.lit(0).alias("rows"), F.lit(0).cast("bigint").alias("total"))
    table = loaded.select("time", F.lit(0).alias("lines"), F.lit(1).alias("rows"), F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
    sums = logged.unionByName(table).groupBy("time").agg(F.sum("lines").alias("log_total"), F.sum("rows").alias("table_rows"), F.sum("total").alias("table_total"))
    status = (
        F.when(F.col("table_rows") == 0, "missing").when(F.col("log_total") == 0, "unknown").when(F.col("table_rows") > 1, "repeated")
        .when(F.col("table_total") != F.col("log_total"), "wrong").otherwise("ok")
    )
    return sums.withColumn("status", status)
