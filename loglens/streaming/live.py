"""The stream jobs wired to live sources with their operational triggers.

Each starter returns the running query; stop it with
``query.stop()`` and start again with the same folders to resume. Folders must
be on shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.sources.streams import socket_lines, topic_replay, topic_stream
from loglens.streaming import topics as TP
from loglens.streaming import wordcounts as W

EVERY_SECOND = {"processingTime": "1 second"}
EVERY_3_SECONDS = {"processingTime": "3 seconds"}


def socket_second_counts(spark: SparkSession, host: str, port: int, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Single-space tokens per one-second batch of arrival time, written and their ten most frequent printed once the second has passed."""
    return W.start_top_words(socket_lines(spark, host, port), checkpoint, "received_at", "1 second", "space", trigger=EVERY_SECOND, out_dir=out_dir,
                             start_name="batch_start")


def socket_window_counts(
    spark: SparkSession, host: str, port: int, out_dir: str, checkpoint: str, size: str = "5 seconds"
) -> StreamingQuery:
    """Per-character white-space tokens per tumbling window of arrival time, each window written when it closes."""
    return W.start_event_time_windows(socket_lines(spark, host, port), out_dir, checkpoint, "received_at", size, "10 seconds",
                                      trigger=EVERY_SECOND)


def socket_running_counts(spark: SparkSession, host: str, port: int, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Cumulative normalised-token counts; changed counts after each batch."""
    return W.start_running_counts(socket_lines(spark, host, port), out_dir, checkpoint, "normalized",
                                  trigger=EVERY_SECOND)


def socket_count_snapshots(spark: SparkSession, host: str, port: int, out_dir: str, checkpoint: str) -> StreamingQuery:
    """The whole running count table every second in which lines arrived."""
    return W.start_count_snapshots(socket_lines(spark, host, port), out_dir, checkpoint, trigger=EVERY_SECOND)


def topic_batch_counts(
    spark: SparkSession, brokers: str, topics: str, out_dir: str, checkpoint: str, starting_offsets: str = "latest"
) -> StreamingQuery:
    """Per 3-second batch: token counts, token total and a ten-token preview of the message values."""
    messages = topic_stream(spark, brokers, topics, starting_offsets)
    return TP.start_topic_batch_counts(messages, out_dir, checkpoint, trigger=EVERY_3_SECONDS)


def topic_copy(spark: SparkSession, brokers: str, topics: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Every message from the earliest offsets to Parquet, once each, resuming from the checkpoint."""
    return TP.start_replay(topic_replay(spark, brokers, topics), out_dir, checkpoint, trigger=EVERY_3_SECONDS)
