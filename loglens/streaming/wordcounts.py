"""Streaming word counts over line and message streams.

* ``start_interval_counts``: counts per (time interval, word), the interval
  being a per-second "batch" or a tumbling window of any size over any
  timestamp column. Each micro-batch writes its partial counts exactly once;
  the result sums partials, so a row counts wherever and whenever it arrives,
  late or out of order, and the last interval is never held back.
* ``start_event_time_windows``: Spark's own windowed aggregation with a
  watermark, append mode: each window is emitted once, when the watermark
  passes its end, and rows arriving after that are dropped. Windows still open
  when the input ends are read from the state store.
* ``start_running_counts``: cumulative counts kept as streaming state
  partitioned by word; changed counts are emitted after each batch.
* ``start_count_snapshots``: the whole running table, emitted on each trigger
  that brought new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.tokens import tokenizer
from loglens.operators.ranking import top_n_per_group
from loglens.session import stored
from loglens.sources.sinks import path_exists
from loglens.streaming.batches import latest_batch, read_batches, write_batch
from loglens.streaming.runner import start

COUNT_SCHEMA = "word string, total bigint"


def _interval_schema(start_name: str) -> str:
    return f"{start_name} timestamp, word string, total bigint"


def interval_counts(rows: DataFrame, time_col: str, size: str, kind: str, text_col: str, start_name: str) -> DataFrame:
    """Batch form: ``start_name, word, total`` per interval of ``time_col``; null times are left out."""
    return (
        rows.where(F.col(time_col).isNotNull())
        .select(
            F.window(time_col, size).start.alias(start_name),
            F.explode(tokenizer(kind)(F.col(text_col))).alias("word"),
        )
        .groupBy(start_name, "word")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def top_per_interval(counts: DataFrame, start_name: str, n: int = 10) -> DataFrame:
    """The n most frequent words of each interval; ties by word descending."""
    return top_n_per_group(counts, [start_name], [F.desc("total"), F.desc("word")], n)


def start_interval_counts(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    time_col: str,
    size: str,
    kind: str,
    text_col: str = "line",
    start_name: str = "window_start",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write each micro-batch's partial interval counts under ``out_dir/partials``."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(interval_counts(batch, time_col, size, kind, text_col, start_name), f"{out_dir}/partials", batch_id)

    return start(stream.select(time_col, text_col).writeStream.foreachBatch(emit), checkpoint, trigger)


def print_top(top: DataFrame, start_name: str) -> None:
    """Print ``interval  word : total`` lines, interval by interval, the most frequent word first."""
    for row in top.orderBy(start_name, F.desc("total"), F.desc("word")).toLocalIterator():
        print(f"{row[start_name]}  {row['word']} : {row['total']}")


def start_top_words(
    stream: DataFrame, checkpoint: str, time_col: str, size: str, kind: str, text_col: str = "line", n: int = 10, trigger: dict | None = None,
    out_dir: str | None = None, start_name: str = "window_start",
) -> StreamingQuery:
    """Print the n most frequent words of every interval, ranked over the whole interval once it has passed.

    For times that never go back, such as arrival times. However many intervals
    a micro-batch covers, each gets its own list. With ``out_dir`` all counts of
    closed intervals are also written there, for ``interval_counts_result``.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = stored(batch.withColumnRenamed("window_start", start_name), "closed_intervals")
        if out_dir:
            write_batch(counts, f"{out_dir}/partials", batch_id)
        print_top(top_per_interval(counts, start_name, n), start_name)

    closed = windowed_counts(stream, time_col, size, "0 seconds", kind, text_col).writeStream.outputMode("append")
    return start(closed.foreachBatch(emit), checkpoint, trigger)


def interval_counts_result(spark: SparkSession, out_dir: str, start_name: str = "window_start") -> DataFrame:
    """Final counts: partials of all batches summed per (interval, word)."""
    partials = read_batches(spark, f"{out_dir}/partials", _interval_schema(start_name))
    return partials.groupBy(start_name, "word").agg(F.sum("total").cast("bigint").alias("total"))


def windowed_counts(stream: DataFrame, time_col: str, size: str, delay: str, kind: str, text_col: str) -> DataFrame:
    """``window_start, word, total`` per tumbling window behind a watermark of ``delay``."""
    return (
        stream.select(time_col, F.explode(tokenizer(kind)(F.col(text_col))).alias("word"))
        .withWatermark(time_col, delay)
        .groupBy(F.window(time_col, size), "word")
        .agg(F.count(F.lit(1)).alias("total"))
        .select(F.col("window.start").alias("window_start"), "word", "total")
    )


def start_event_time_windows(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    time_col: str,
    size: str = "5 seconds",
    delay: str = "0 seconds",
    kind: str = "whitespace_char",
    text_col: str = "line",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Windowed counts by event time with a watermark of ``delay``, append mode, to Parquet."""
    counts = windowed_counts(stream, time_col, size, delay, kind, text_col)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/closed")
    return start(writer, checkpoint, trigger)


def event_time_windows_result(spark: SparkSession, out_dir: str, checkpoint: str, drain_open: bool = True) -> DataFrame:
    """Emitted windows, plus (with ``drain_open``) the windows still open in the state store."""
    schema = "window_start timestamp, word string, total bigint"
    closed = (
        spark.read.schema(schema).parquet(f"{out_dir}/closed")
        if path_exists(spark, f"{out_dir}/closed")
        else spark.createDataFrame([], schema)
    )
    if not drain_open or not path_exists(spark, f"{checkpoint}/state"):
        return closed
    state = spark.read.format("statestore").load(checkpoint)
    # The state value holds the count's aggregation buffer; its field name is Spark's, so look it up.
    buffer_field = state.schema["value"].dataType.fieldNames()[0]
    still_open = state.select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.word").alias("word"),
        F.col("value").getField(buffer_field).cast("bigint").alias("total"),
    )
    return closed.unionByName(still_open)


def running_counts(stream: DataFrame, kind: str, text_col: str = "line") -> DataFrame:
    """Streaming aggregate: cumulative ``word, total``; state is partitioned by word."""
    return (
        stream.select(F.explode(tokenizer(kind)(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def start_running_counts(
    stream: DataFrame, out_dir: str, checkpoint: str, kind: str, text_col: str = "line", trigger: dict | None = None
) -> StreamingQuery:
    """Emit changed counts after each batch (update mode) under ``out_dir/updates``."""
    writer = (
        running_counts(stream, kind, text_col)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_dir}/updates", batch_id))
    )
    return start(writer, checkpoint, trigger)


def latest_counts(spark: SparkSession, out_dir: str, key: str = "word", schema: str = COUNT_SCHEMA) -> DataFrame:
    """Final running counts: for each key the value of its newest update."""
    updates = read_batches(spark, f"{out_dir}/updates", schema)
    return updates.groupBy(key).agg(F.max_by("total", "batch_id").alias("total"))


def start_count_snapshots(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    kind: str = "normalized",
    text_col: str = "line",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit the complete running table on each trigger that changed it (e.g. every second).

    Counts only grow, so the table has changed exactly if their sum has.
    """
    path = f"{out_dir}/snapshots"

    def emit(batch: DataFrame, batch_id: int) -> None:
        total = F.coalesce(F.sum("total"), F.lit(0))
        if batch.agg(total).first() != latest_batch(batch.sparkSession, path, COUNT_SCHEMA).agg(total).first():
            write_batch(batch, path, batch_id)

    return start(running_counts(stream, kind, text_col).writeStream.outputMode("complete").foreachBatch(emit), checkpoint, trigger)


def last_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_batch(spark, f"{out_dir}/snapshots", COUNT_SCHEMA)
