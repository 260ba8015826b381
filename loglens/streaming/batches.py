"""Exactly-once per-micro-batch outputs.

A ``foreachBatch`` function may run again for the same ``batch_id`` after a
stop at any point; the replayed batch has the same input. Every attempt writes
to a folder of its own, and a finished one is then named in ``_committed``.
Readers take only the named attempts and a batch that has one is skipped, so
leftovers of a stopped attempt count for nothing and a replay adds nothing.
This does not depend on Spark's own success markers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.sinks import create_file, list_names


def _committed(spark: SparkSession, path: str) -> dict[int, str]:
    """Attempt of each finished batch. Should a batch have two, all readers agree on one."""
    names = (name.split(".", 1) for name in sorted(list_names(spark, f"{path}/_committed")) if name[:1].isdigit())
    return {int(batch_id): attempt for batch_id, attempt in names}


def _folder(path: str, batch_id: int, attempt: str) -> str:
    return f"{path}/batch_id={batch_id}/attempt={attempt}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    if batch_id in _committed(df.sparkSession, path):
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(_folder(path, batch_id, attempt))
    create_file(df.sparkSession, f"{path}/_committed/{batch_id}.{attempt}")


def _read(spark: SparkSession, path: str, schema: str, found: dict[int, str]) -> DataFrame:
    if not found:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    files = [_folder(path, batch_id, attempt) for batch_id, attempt in found.items()]
    rows = spark.read.schema(f"{schema}, batch_id bigint, attempt string").option("basePath", path).parquet(*files)
    return rows.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("bigint"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch outputs under ``path`` with a ``batch_id`` column (empty if none ran)."""
    return _read(spark, path, schema, _committed(spark, path))


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows of one batch, which must have been written."""
    attempt = _committed(spark, path).get(batch_id)
    if attempt is None:
        raise FileNotFoundError(f"no output of batch {batch_id} under {path}")
    return _read(spark, path, schema, {batch_id: attempt}).drop("batch_id")


def latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the newest batch output only (e.g. the last complete snapshot)."""
    found = _committed(spark, path)
    return _read(spark, path, schema, {max(found): found[max(found)]} if found else {}).drop("batch_id")
