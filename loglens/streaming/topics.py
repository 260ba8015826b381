"""Message-topic streams: per-interval counts with totals and previews, replay, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.tokens import tokens_space
from loglens.operators.messages import ERROR_START, first_followups
from loglens.operators.ranking import top_n_per_group
from loglens.session import stored
from loglens.sources.sinks import path_exists
from loglens.streaming.batches import read_batches, write_batch
from loglens.streaming.runner import start

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value"]
PREVIEW_ORDER = ["topic", "partition", "offset", "pos"]


def start_topic_batch_counts(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    size: str = "3 seconds",
    preview_rows: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per interval of ``ts``: single-space token counts, the token total and a short preview.

    The three outputs are written once per ``batch_id``. Messages are tokenized
    once; the tokens are stored, since those of a large batch outgrow memory.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        msgs = stored(batch.select(
            F.window("ts", size).start.alias("batch_start"),
            "topic",
            "partition",
            "offset",
            tokens_space(F.col("value")).alias("tokens"),
        ), "batch_tokens")
        tokens = msgs.select("batch_start", *PREVIEW_ORDER[:3], F.posexplode("tokens").alias("pos", "word"))
        counts = tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("total"))
        write_batch(counts, f"{out_dir}/counts", batch_id)
        totals = msgs.groupBy("batch_start").agg(
            # A null value has no tokens (spelled out: legacy sessions size a null array as -1).
            F.sum(F.when(F.col("tokens").isNull(), F.lit(0)).otherwise(F.size("tokens"))).cast("bigint").alias("tokens")
        )
        write_batch(totals, f"{out_dir}/totals", batch_id)
        preview = top_n_per_group(tokens, ["batch_start"], [F.col(c) for c in PREVIEW_ORDER], preview_rows)
        write_batch(preview, f"{out_dir}/preview", batch_id)

    return start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def topic_batch_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, f"{out_dir}/counts", "batch_start timestamp, word string, total bigint")
    return parts.groupBy("batch_start", "word").agg(F.sum("total").cast("bigint").alias("total"))


def topic_batch_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, f"{out_dir}/totals", "batch_start timestamp, tokens bigint")
    return parts.groupBy("batch_start").agg(F.sum("tokens").cast("bigint").alias("tokens"))


def topic_batch_preview_result(spark: SparkSession, out_dir: str, rows: int = 10) -> DataFrame:
    schema = "batch_start timestamp, topic string, partition int, offset bigint, pos int, word string"
    parts = read_batches(spark, f"{out_dir}/preview", schema)
    return top_n_per_group(parts, ["batch_start"], [F.col(c) for c in PREVIEW_ORDER], rows).select("batch_start", "word")


def start_replay(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy every message (retries included) to a Parquet sink exactly once."""
    writer = stream.select(*MESSAGE_COLUMNS).writeStream.format("parquet").option("path", f"{out_dir}/messages")
    return start(writer, checkpoint, trigger)


def replay_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "topic string, partition int, offset bigint, key string, value string"
    path = f"{out_dir}/messages"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def messages_for_publish(lines: DataFrame) -> DataFrame:
    """One message per line: key is ``seq`` in decimal digits, value the line unchanged."""
    return lines.select(F.col("seq").cast("string").alias("key"), F.col("line").alias("value"))


# How a readable message begins: date and time, level, component.
LOG_MESSAGE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([A-Z]+) ([A-Za-z0-9]+): "


def parse_log_messages(messages: DataFrame) -> DataFrame:
    """Add ``logged_at`` (UTC), ``level`` and ``component``; ``logged_at`` is null for unreadable messages."""
    at, level, component = (F.regexp_extract("value", LOG_MESSAGE, i) for i in (1, 2, 3))
    return messages.withColumns({"logged_at": F.concat(at, F.lit("Z")).try_cast("timestamp"), "level": level, "component": component})


def start_error_rates(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Messages and errors per hour and component; unreadable messages go aside with their position.

    Each micro-batch writes its partial counts once, so late messages count too.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_log_messages(batch)
        readable = parsed.where("logged_at is not null").select(F.window("logged_at", "1 hour").start.alias("hour_start"), "component", "level")
        counts = readable.groupBy("hour_start", "component").agg(F.count("*").alias("messages"), F.count_if(F.col("level") == "ERROR").alias("errors"))
        write_batch(counts, f"{out_dir}/counts", batch_id)
        write_batch(parsed.where("logged_at is null").select("topic", "partition", "offset", "value"), f"{out_dir}/unreadable", batch_id)

    return start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def error_rates_result(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, f"{out_dir}/counts", "hour_start timestamp, component string, messages bigint, errors bigint")
    sums = parts.groupBy("hour_start", "component").agg(F.sum("messages").alias("messages"), F.sum("errors").alias("errors"))
    return sums.withColumn("error_share", F.col("errors") / F.col("messages"))


def unreadable_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/unreadable", "topic string, partition int, offset bigint, value string").drop("batch_id")


FOLLOWUP_SCHEMA = "partition int, offset bigint, key string, ts timestamp"


def start_followups(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the positions of application errors and of job events, once each, from a stream of both topics.

    What follows an error may arrive before it, or much later, so they are
    matched when the result is read; no message is too late for that.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        own = ["partition", "offset", "key", "ts"]
        write_batch(batch.where((F.col("topic") == "app-log") & F.col("value").rlike(ERROR_START)).select(*own), f"{out_dir}/errors", batch_id)
        write_batch(batch.where("topic = 'job-events'").select(*own), f"{out_dir}/events", batch_id)

    return start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def followups_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each error landed so far with its first follow-up."""
    errors, events = (read_batches(spark, f"{out_dir}/{kind}", FOLLOWUP_SCHEMA) for kind in ("errors", "events"))
    return first_followups(errors, events)
