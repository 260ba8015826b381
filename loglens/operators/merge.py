"""Keyed replacement of table contents (an idempotent upsert)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_matching(existing: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """``existing`` minus rows whose ``key`` equals a new key, plus ``new_rows``.

    Other existing rows stay as they are, repeats and null values included; a
    null key never matches. Applying it again with the same new rows gives the
    same table, so a rerun is harmless. ``new_rows`` is read twice: store it
    first if it is costly to compute. Spark picks the join by size.
    """
    keys = new_rows.select(F.col(key).alias("_new_key")).where(F.col("_new_key").isNotNull()).distinct()
    kept = existing.join(keys, existing[key] == keys["_new_key"], "left_anti")
    return kept.unionByName(new_rows.select(*existing.columns))
