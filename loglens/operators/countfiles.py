"""Key/count text files written by earlier jobs.

Two parsers, as the jobs that read these files use them:

* strict (``keyword TAB count``): a line is used when its trimmed form is
  non-empty and the line holds a tab; the raw text after the first tab must be
  a valid 32-bit integer (``[+-]digits``) or the whole job fails.
* lenient: split at every tab and drop trailing empty fields; a line left with
  fewer than two fields is set aside. Both fields are trimmed and an invalid
  count becomes 0. The count comes first in hot-keyword files and second in
  time files.

Each line is one row; nothing is merged across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.strings import strict_int, trim_control

STRICT_PREFIXES = ("keywords/", "keywords_edited/")
LENIENT_PREFIXES = ("hot/", "times/")


def under(prefix: str) -> Column:
    """Rows of files under a folder prefix (pushed into the Parquet scan)."""
    return F.col("file_name").startswith(prefix)


def _strict_parts(line: Column):
    used = (trim_control(line) != "") & line.contains("\t")
    key = F.substring_index(line, "\t", 1)
    # get() tolerates a missing element (null), where [] raises under ANSI mode.
    count_text = F.get(F.split(line, "\t", 2), 1)
    return used, key, count_text


def parse_counts_strict(lines: DataFrame, key_name: str = "keyword") -> DataFrame:
    """``key, total`` per used line; an unparsable count fails the job.

    The check is part of the row filter, not of a projected column, so it runs
    for every used line even when a caller keeps only the key (column pruning
    would drop an unused projection, but never a filter).
    """
    line = F.col("line")
    used, key, count_text = _strict_parts(line)
    parsed = strict_int(count_text)
    checked = F.when(parsed.isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unparsable count in line: "), line))
    )
    return lines.where(used & checked).select(key.alias(key_name), parsed.cast("bigint").alias("total"))


def strict_rejects(lines: DataFrame) -> DataFrame:
    """Used lines whose count the strict parser would reject."""
    line = F.col("line")
    used, _, count_text = _strict_parts(line)
    return lines.where(used & strict_int(count_text).isNull())


def lenient_ok(line: Column) -> Column:
    """At least two fields remain after dropping trailing empty ones: a tab is followed by a non-tab."""
    return line.rlike("\t[^\t]")


def parse_counts_lenient(lines: DataFrame, count_first: bool, key_name: str) -> DataFrame:
    """``key_name, total`` (int) per loadable line; bad counts become 0."""
    line = F.col("line")
    f1 = trim_control(F.split_part(line, F.lit("\t"), F.lit(1)))
    f2 = trim_control(F.split_part(line, F.lit("\t"), F.lit(2)))
    count_text, key = (f1, f2) if count_first else (f2, f1)
    return lines.where(lenient_ok(line)).select(
        key.alias(key_name), F.coalesce(strict_int(count_text), F.lit(0)).alias("total")
    )


def lenient_rejects(lines: DataFrame) -> DataFrame:
    return lines.where(~lenient_ok(F.col("line")))


def count_file_rejects(count_lines: DataFrame) -> DataFrame:
    """Lines of the count files that their job's parser would reject, in one scan."""
    line = F.col("line")
    used, _, count_text = _strict_parts(line)
    strict = under(STRICT_PREFIXES[0]) | under(STRICT_PREFIXES[1])
    lenient = under(LENIENT_PREFIXES[0]) | under(LENIENT_PREFIXES[1])
    rejected = (strict & used & strict_int(count_text).isNull()) | (lenient & ~lenient_ok(line))
    return count_lines.where(rejected).select("file_name", "byte_offset", "line")
