"""Approximate statistics in bounded memory.

* distinct counts use sketches: HyperLogLog (``hll_sketch_agg``) for one
  global count, theta sketches (``theta_sketch_agg``) per group. Each task
  builds one sketch per group and only sketches are shuffled and merged,
  instead of every distinct value.
* heavy hitters use a frequent-items pass whose state is bounded by
  ``1 / support`` candidates, then count only those candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, lg_k: int = 14, alias: str = "estimate") -> DataFrame:
    """One row: estimated number of distinct values of ``col`` (as double)."""
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias(alias))


def approx_distinct_per_group(df: DataFrame, group: str, col: str, lg_k: int = 12, alias: str = "estimate") -> DataFrame:
    """Per group: estimated number of distinct values of ``col`` (as double).

    Uses a theta sketch with ``2**lg_k`` nominal entries: it holds the 64-bit
    hashes themselves until a group passes that size, so smaller groups are
    counted exactly, and larger ones have a relative standard error of about
    ``1 / sqrt(2**lg_k)``. Small groups also keep small sketches, which suits
    many groups of mostly modest size.
    """
    return df.groupBy(group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_k)).cast("double").alias(alias)
    )


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, support: float = 0.005) -> DataFrame:
    """``col, share`` for values carried by at least ``min_share`` of the rows.

    Pass 1 finds candidates with Spark's frequent-items aggregate: no false
    negatives above ``support``, and at most about ``1 / support`` candidates,
    so the list brought to the driver has a proven bound. Pass 2 counts those
    candidates exactly, together with the row total, in one aggregation; shares
    are therefore exact and the threshold is applied without error.
    """
    if not support < min_share:
        raise ValueError("support must be below min_share so no heavy value is missed")
    row = df.stat.freqItems([col], support).first()
    candidates = [v for v in (row[0] if row else []) if v is not None]
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{col} string, share double")
    bucket = F.when(F.col(col).isin(candidates), F.col(col))
    # At most len(candidates) + 1 rows remain here, so one window over all of them is cheap.
    counted = df.groupBy(bucket.alias(col)).agg(F.count(F.lit(1)).alias("n"))
    with_total = counted.withColumn("all_rows", F.sum("n").over(Window.partitionBy()))
    return with_total.where(
        F.col(col).isNotNull() & (F.col("n") * F.lit(1.0) >= F.lit(min_share) * F.col("all_rows"))
    ).select(col, (F.col("n") / F.col("all_rows")).alias("share"))
