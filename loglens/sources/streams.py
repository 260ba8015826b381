"""Live stream sources: socket lines and Kafka topics.

Both return the same columns as the stored tables the jobs are tested on
(``socket_lines`` and ``topic_messages``), so every streaming job runs
unchanged on a live feed or on a replay of stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text read as a TCP client: ``line, received_at``.

    The socket source is not replayable, so it suits tests and demos; use a
    topic or landed files where a restart must not lose input.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("received_at"))


def topic_stream(
    spark: SparkSession,
    brokers: str,
    topics: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Messages of a comma-separated set of Kafka topics with key and value as UTF-8 strings.

    Starts at the latest offsets unless told otherwise; on restart a query
    resumes from the offsets in its checkpoint, not from consumer-group offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def topic_replay(spark: SparkSession, brokers: str, topics: str, options: dict | None = None) -> DataFrame:
    """Messages from the earliest offset of every partition (first run only)."""
    return topic_stream(spark, brokers, topics, starting_offsets="earliest", options=options)


def publish_stream(stream: DataFrame, brokers: str, topic: str, checkpoint: str, options: dict | None = None):
    """Continuously publish ``key, value`` rows to a topic, acknowledged by all in-sync replicas."""
    writer = (
        stream.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("checkpointLocation", checkpoint)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()
