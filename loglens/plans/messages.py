"""Batch jobs over message-topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import messages as M
from loglens.sources.tables import read_table


def dedupe_topic_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages without the producer retries that repeat their predecessor."""
    messages = read_table(spark, tables_dir, "topic_messages").select("topic", "partition", "offset", "key", "value")
    return M.drop_retries(messages)


def error_last_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each error, the last warning that the same component gave before it."""
    return M.last_warnings(read_table(spark, tables_dir, "topic_messages"))


def component_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of the durations that each component logs."""
    return M.component_latency(read_table(spark, tables_dir, "topic_messages"))
