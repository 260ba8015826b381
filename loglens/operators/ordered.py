"""Running aggregates and joins that no single key can overload."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import stored

HOT_KEYS = 1000


def running(rows: DataFrame, keys: list[str], order: list[str | Column], aggs: dict[str, Callable[[str], Column]]) -> DataFrame:
    """The rows, each column of ``aggs`` replaced by its aggregate over the rows of the same keys up to this one.

    Aggregates must not depend on order or grouping and keep the column's type:
    sums of bigint, minima, maxima, ``bit_xor``. Among rows equal in ``keys`` and
    ``order`` any may come first. Null keys are equal.

    The rows are sorted into slices of about equal size, so a key with a third
    of all rows spreads over many tasks. What a key has gathered in earlier
    slices enters the next one as an extra first row.
    """
    slices = stored(rows.repartitionByRange(*keys, *order).withColumn("__slice", F.spark_partition_id()), "slices")
    gathered = slices.groupBy(*keys, "__slice").agg(*[f(c).alias(c) for c, f in aggs.items()])
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = gathered.select(*keys, "__slice", *[f(c).over(earlier).alias(c) for c, f in aggs.items()], F.count("*").over(earlier).alias("__slices"))
    both = slices.withColumn("__own", F.lit(True)).unionByName(
        carried.where("__slices > 0").drop("__slices").withColumn("__own", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("__slice", *keys).orderBy("__own", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumns({c: f(c).over(so_far) for c, f in aggs.items()}).where("__own").select(*rows.columns)


def join_hot(many: DataFrame, one: DataFrame, keys: list[str]) -> DataFrame:
    """``many`` left-joined with ``one``, which has at most one row per key.

    The most frequent keys of ``many`` are joined by broadcasting their rows of
    ``one``, at most ``HOT_KEYS`` of them. Any other key holds less than that
    part of the rows, so the shuffled join of the rest is even. ``many`` is read
    three times and should be stored. Keys must not be null.
    """
    hot = many.groupBy(*keys).count().orderBy(F.desc("count"), *keys).limit(HOT_KEYS).select(*keys)
    found = hot.join(F.broadcast(one.join(F.broadcast(hot), keys, "left_semi")), keys, "left").withColumn("__hot", F.lit(True))
    quick = many.join(F.broadcast(found), keys).drop("__hot")
    rest = many.join(F.broadcast(hot), keys, "left_anti").join(one, keys, "left")
    return quick.unionByName(rest)
