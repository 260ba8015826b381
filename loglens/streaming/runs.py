"""Runs of messages: series of one key's messages with no long pause, followed live.

Every micro-batch joins its messages to the runs known so far and stores the
runs of all keys that changed; the newest batch of a key holds all its runs. A
run is reported once the newest message of all is more than the pause past its
end. A message that comes later still counts: the report that it changes is
withdrawn, and the new run is reported when it has ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.messages import ERROR_START
from loglens.session import stored
from loglens.streaming.batches import read_batches, write_batch
from loglens.streaming.runner import start

RUN = ["key", "run_start", "run_end", "messages", "errors"]
SCHEMA = "key string, run_start timestamp, run_end timestamp, messages bigint, errors bigint"
BATCHES_PER_SNAPSHOT = 32


def _pause(minutes: int) -> Column:
    return F.expr(f"INTERVAL {minutes} MINUTES")


def merge_runs(parts: DataFrame, minutes: int) -> DataFrame:
    """Runs made of parts of runs that lie at most ``minutes`` apart."""
    by_time = Window.partitionBy("key").orderBy("run_start", "run_end")
    opens = F.col("run_start") > F.max("run_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1)) + _pause(minutes)
    numbered = parts.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("run", F.sum("opens").over(by_time))
    return numbered.groupBy("key", "run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("messages").alias("messages"), F.sum("errors").alias("errors")).select(*RUN)


def message_parts(messages: DataFrame, minutes: int) -> DataFrame:
    """One row per key and clock interval of ``minutes``, whose messages always share a run, so a busy key brings few rows."""
    own = messages.where("key is not null and ts is not null")
    return own.groupBy("key", F.window("ts", f"{minutes} minutes").alias("block")).agg(
        F.min("ts").alias("run_start"), F.max("ts").alias("run_end"), F.count("*").alias("messages"),
        F.count_if(F.col("value").rlike(ERROR_START)).alias("errors")).select(*RUN)


def known_runs(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """All runs so far, open ones included, or those known before a batch, with whether each was ``reported``."""
    schema = f"{SCHEMA}, reported boolean"
    whole, changed = (read_batches(spark, f"{out_dir}/{kind}", schema) for kind in ("snapshots", "runs"))
    if before is not None:
        whole, changed = whole.where(F.col("batch_id") < before), changed.where(F.col("batch_id") < before)
    last = whole.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    rows = whole.where(F.col("batch_id") == last).unionByName(changed.where(F.col("batch_id") > last))
    newest = rows.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["key", "batch_id"], "left_semi").select(*RUN, "reported")


def start_runs(stream: DataFrame, out_dir: str, checkpoint: str, minutes: int = 60, trigger: dict | None = None) -> StreamingQuery:
    """Follow the runs of every key; see ``run_reports`` for those that ended and ``known_runs`` for all."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = stored(known_runs(spark, out_dir, batch_id), "known_runs")
        parts = stored(message_parts(batch, minutes), "run_parts")
        newest = known.select("run_end").unionAll(parts.select("run_end")).agg(F.max("run_end")).first()[0]
        ended = F.col("run_end") + _pause(minutes) < F.lit(newest)
        changed = parts.select("key").unionAll(known.where(ended & ~F.col("reported")).select("key")).distinct()
        old = known.join(changed, "key", "left_semi")
        told = old.where("reported").select(*RUN, "reported")
        now = stored(merge_runs(parts.unionByName(old.select(*RUN)), minutes).join(told, RUN, "left"), "merged_runs")
        was_told = F.coalesce("reported", F.lit(False))
        write_batch(now.withColumn("reported", was_told | ended), f"{out_dir}/runs", batch_id)
        withdrawn = told.join(now, RUN, "left_anti").select(*RUN, F.lit(True).alias("withdrawn"))
        write_batch(now.where(ended & ~was_told).select(*RUN, F.lit(False).alias("withdrawn")).unionByName(withdrawn), f"{out_dir}/reports", batch_id)
        if batch_id % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1:
            write_batch(known_runs(spark, out_dir, batch_id + 1), f"{out_dir}/snapshots", batch_id)

    return start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def run_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reported runs in the order of ``batch_id``; a ``withdrawn`` one takes back an earlier report."""
    return read_batches(spark, f"{out_dir}/reports", f"{SCHEMA}, withdrawn boolean")
