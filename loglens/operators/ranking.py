"""Top-k rankings.

``top_k`` keeps ``orderBy`` next to ``limit`` so Spark plans a
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
are merged, never a full sort. ``top_n_per_group`` uses ``row_number`` under a
limit, which Spark turns into a per-task group limit before the shuffle, so a
huge group never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` (ties broken by the order columns)."""
    return df.orderBy(*order).limit(k)


def top_words(counts: DataFrame, k: int = 10, key: str = "word") -> DataFrame:
    """``total, key`` for the k greatest counts; ties by key descending (UTF-8 byte order)."""
    return top_k(counts, [F.desc("total"), F.desc(key)], k).select("total", key)


def top_k_distinct_counts(counts: DataFrame, k: int = 100, key: str = "keyword") -> DataFrame:
    """The k greatest distinct totals with one key each (the greatest), ascending.

    Keys sharing a total collapse into one row. Grouping by total first shrinks
    the data to the number of distinct totals before anything is ranked.
    """
    per_total = counts.groupBy("total").agg(F.max(key).alias(key))
    return top_k(per_total, [F.desc("total")], k).orderBy("total").select("total", key)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """At most n rows per group, the first by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
