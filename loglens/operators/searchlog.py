"""Search-log parsing, de-duplication and keyword statistics.

A raw line is ``actor SEP [keyword] SEP ...``. The keyword is field 2 with its
first and last character removed, whatever they are, so ``[new york]`` gives
``ne`` (fields split before unwrapping). Empty lines are skipped. A non-empty
line is rejected when it has no field, only one field, or a field 2 shorter
than three characters; rejects are kept aside with their file and offset
instead of failing the job.

All statistics are exact and case-sensitive. They run as hash aggregations
with map-side partial aggregation, so a keyword carried by a large share of
the log (or a bot actor) is reduced to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import last_field, leading_fields, position_columns, unwrap
from loglens.functions.strings import utf16_length
from loglens.session import stored

NO_FIELDS, MISSING_KEYWORD, SHORT_KEYWORD = "no_fields", "missing_keyword", "short_keyword"


def parse_search_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``actor``, ``keyword``, ``status`` (``good``, ``empty`` or a reject reason)."""
    line = F.col(line_col)
    parsed = lines.select("*", leading_fields(line))
    f1, f2 = F.col("_f1"), F.col("_f2")
    status = (
        F.when(line == "", F.lit("empty"))
        .when(f1 == "", F.lit(NO_FIELDS))
        .when(f2 == "", F.lit(MISSING_KEYWORD))
        .when(F.length(f2) < 3, F.lit(SHORT_KEYWORD))
        .otherwise(F.lit("good"))
    )
    return parsed.select(*lines.columns, f1.alias("actor"), unwrap(f2).alias("keyword"), status.alias("status"))


def good_searches(lines: DataFrame, line_col: str = "line", on_error: str = "drop") -> DataFrame:
    """Rows of good lines with ``actor`` and ``keyword`` (input columns kept).

    ``on_error="drop"`` leaves bad lines out (list them with
    ``search_log_rejects``); ``"fail"`` stops the job at the first bad line.
    The check is part of the filter, so it cannot be pruned away.
    """
    status = F.col("status")
    if on_error == "drop":
        keep = status == "good"
    elif on_error == "fail":
        keep = F.when(status.isin("good", "empty"), status == "good").otherwise(
            F.raise_error(F.concat(F.lit("unparsable search log line ("), status, F.lit("): "), F.col(line_col)))
        )
    else:
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parse_search_log(lines, line_col).where(keep).drop("status")


def search_log_rejects(lines: DataFrame) -> DataFrame:
    """Every non-empty line the parser cannot take: ``file_name, byte_offset, line, reason``."""
    parsed = parse_search_log(lines)
    return parsed.where(~F.col("status").isin("good", "empty")).select(
        *position_columns(parsed), "line", F.col("status").alias("reason")
    )


def distinct_searches(searches: DataFrame) -> DataFrame:
    """Distinct ``(actor, keyword)`` pairs; other fields play no part."""
    return searches.select("actor", "keyword").distinct()


def keyword_counts(searches: DataFrame) -> DataFrame:
    """Distinct actors per keyword: ``keyword, total``.

    Plans as a distinct on (keyword, actor) followed by a partially aggregated
    count, so the hot keyword never lands whole in one task.
    """
    return distinct_searches(searches).groupBy("keyword").agg(F.count(F.lit(1)).alias("total"))


def keyword_search_counts(searches: DataFrame) -> DataFrame:
    """Raw search volume per keyword: every good line counts, repeats included."""
    return searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"))


def actor_keyword_counts(searches: DataFrame) -> DataFrame:
    """Distinct keywords per actor: ``actor, keywords``."""
    return distinct_searches(searches).groupBy("actor").agg(F.count(F.lit(1)).alias("keywords"))


def average_keyword_length(searches: DataFrame, label: str = "20160731") -> DataFrame:
    """Mean keyword length in UTF-16 units over distinct pairs, under a date label.

    Grouping by the constant label means empty input gives no row.
    """
    return (
        distinct_searches(searches)
        .groupBy(F.lit(label).alias("label"))
        .agg(F.avg(utf16_length(F.col("keyword"))).alias("avg_length"))
    )


def log_day(file_name_col: str = "file_name"):
    """The ``dt=YYYY-MM-DD`` folder of a log file path ('' when there is none)."""
    return F.regexp_extract(F.col(file_name_col), r"(?:^|/)dt=([^/]+)/", 1)


def daily_keyword_counts(searches: DataFrame) -> DataFrame:
    """Distinct actors per (day, keyword), the day taken from the log file's folder."""
    return (
        searches.select(log_day().alias("day"), "actor", "keyword")
        .distinct()
        .groupBy("day", "keyword")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def keyword_reach_by_day(searches: DataFrame) -> DataFrame:
    """``day, keyword, actors, change``: distinct actors per keyword and calendar day, and the change from the day before.

    A keyword nobody searched the day before had 0 actors then; ``change`` is null
    if that day has no search at all. Files outside a ``dt=YYYY-MM-DD`` folder are left out.
    """
    day = F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("day").try_cast("date"))
    reach = daily_keyword_counts(searches).select(day.alias("day"), "keyword", F.col("total").alias("actors")).where(F.col("day").isNotNull())
    before = reach.select(F.date_add("day", 1).alias("day"), "keyword", F.col("actors").alias("earlier"))
    logged = before.select("day", F.lit(True).alias("logged")).distinct()
    change = F.when(F.col("logged"), F.col("actors") - F.coalesce("earlier", F.lit(0)))
    return reach.join(before, ["day", "keyword"], "left").join(logged, "day", "left").select("day", "keyword", "actors", change.alias("change"))


def related_keywords(searches: DataFrame, one_in: int = 1000) -> DataFrame:
    """``keyword, related, actors, confidence, lift``: keywords that the same actors search, in both directions.

    A pair counts if at least one in ``one_in`` of all actors searched both.
    ``confidence`` is the share of the keyword's actors who also searched the
    related one; ``lift`` compares that with the related keyword's share of all actors.

    Both keywords of such a pair have that many actors themselves, so rarer ones
    go before any are paired. That leaves at most ``one_in`` times the average
    number of keywords per actor, which also bounds the pairs of a bot that
    searches for everything, however long the log is.
    """
    pairs = stored(distinct_searches(searches), "distinct_searches")
    everyone = pairs.agg(F.count_distinct("actor")).first()[0]
    frequent = pairs.groupBy("keyword").agg(F.count("*").alias("total")).where(F.col("total") * one_in >= everyone)
    own = pairs.join(frequent, "keyword").select("actor", "keyword", "total")
    other = own.select("actor", F.col("keyword").alias("related"), F.col("total").alias("related_total"))
    both = (
        own.join(other, "actor").where("keyword < related")
        .groupBy("keyword", "related", "total", "related_total").agg(F.count("*").alias("actors"))
        .where(F.col("actors") * one_in >= everyone)
    )
    swapped = [F.col(c).alias(name) for c, name in (("related", "keyword"), ("keyword", "related"), ("related_total", "total"), ("total", "related_total"))]
    directed = both.select("actors", F.inline(F.array(F.struct("keyword", "related", "total", "related_total"), F.struct(*swapped))))
    confidence = F.col("actors") / F.col("total")
    return directed.select("keyword", "related", "actors", confidence.alias("confidence"),
                           (confidence / (F.col("related_total") / F.lit(everyone))).alias("lift"))


def log_date() -> Column:
    """``log_day`` as a date, null unless it is a valid ``YYYY-MM-DD``."""
    return F.when(log_day().rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), log_day().try_cast("date"))


def reach_cube(searches: DataFrame) -> DataFrame:
    """``day, site, keyword, searches, actors`` for every combination, every subtotal and the grand total; null stands for all.

    ``site`` is the host of the URL in a line's last field. Searches are reduced
    to one row per actor and combination first. Each subtotal then meets an
    actor once, and only counts go on, so the grand total is as even as the rest.
    """
    site = F.regexp_extract(last_field(F.col("line")), r"^https?://([^/?#:]+)", 1)
    own = searches.select(log_date().alias("day"), site.alias("site"), "keyword", "actor").where("day is not null and site != ''")
    each = own.groupBy("day", "site", "keyword", "actor").agg(F.count("*").alias("searches"))
    levels = ["day", "site", "keyword"]
    sets = [[c for i, c in enumerate(levels) if kept >> i & 1] for kept in range(8)]
    sums = each.groupingSets([[F.col(c) for c in (*s, "actor")] for s in sets], *levels, "actor").agg(F.sum("searches").alias("searches"))
    return sums.groupBy(*levels).agg(F.sum("searches").alias("searches"), F.count("*").alias("actors"))
