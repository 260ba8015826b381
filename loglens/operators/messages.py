"""Message-topic records: retries, what comes before and after errors, and latencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordered import join_hot, running
from loglens.session import stored

POSITION = ["topic", "partition", "offset"]


def drop_retries(messages: DataFrame) -> DataFrame:
    """Messages that do not repeat the message at the previous offset of their partition.

    A retry has the same key (nulls equal) and value as the message at
    ``offset - 1`` of the same topic and partition. This is an anti-join on
    the position plus the payload, hashed on all of them: unlike a window per
    topic partition it never puts one partition's messages in one task, so a
    partition holding a large share of the topic still spreads evenly.
    """
    previous = messages.select(
        F.col("topic").alias("p_topic"),
        F.col("partition").alias("p_partition"),
        (F.col("offset") + 1).alias("p_next"),
        F.col("key").alias("p_key"),
        F.col("value").alias("p_value"),
    )
    cond = (
        (F.col("topic") == F.col("p_topic"))
        & (F.col("partition") == F.col("p_partition"))
        & (F.col("offset") == F.col("p_next"))
        & F.col("key").eqNullSafe(F.col("p_key"))
        & F.col("value").eqNullSafe(F.col("p_value"))
    )
    return messages.join(previous, cond, "left_anti")


# How a readable message begins: date and time, level, component.
LOG_HEADER = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ([A-Z]+) ([A-Za-z0-9]+): "
ERROR_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ERROR "
# A duration stands between spaces, in milliseconds: "took 223 ms".
DURATION = r" ([0-9]{1,18}) ms(?![A-Za-z0-9])"


def readable_messages(messages: DataFrame) -> DataFrame:
    """Messages that begin like a log line, with their ``level`` and ``component``."""
    parsed = messages.withColumns({"level": F.regexp_extract("value", LOG_HEADER, 1), "component": F.regexp_extract("value", LOG_HEADER, 2)})
    return parsed.where("component != ''")


def last_warnings(messages: DataFrame) -> DataFrame:
    """Each error with the last warning that its component gave before it, by time and then position; nulls if none did.

    The latest warning is carried along the sorted messages of a component, over
    as many tasks as they fill, so one busy component doesn't hold up the job.
    """
    own = readable_messages(messages).where("level in ('ERROR', 'WARN')")
    at = F.struct("ts", *POSITION)
    marked = own.select("component", "ts", *POSITION, "level", F.when(F.col("level") == "WARN", at).alias("warning"))
    found = running(marked, ["component"], ["ts", *POSITION], {"warning": F.max})
    return found.where("level = 'ERROR'").select(
        *POSITION, "component", *[F.col(f"warning.{c}").alias(f"warning_{c}") for c in POSITION], F.col("warning.ts").alias("warning_at"))


def first_followups(errors: DataFrame, events: DataFrame, minutes: int = 15) -> DataFrame:
    """Each error with the first event of the same key within ``minutes`` from its own time on; nulls if there is none.

    Both inputs have ``partition, offset, key, ts``. Going back in time, the
    earliest event so far is carried from row to row, so nothing is paired and a
    busy key spreads over many tasks.
    """
    own = ["partition", "offset", "key", "ts"]
    event = F.struct("ts", "partition", "offset")
    both = events.where("key is not null").select(*own, event.alias("next"), F.lit(False).alias("error")).unionByName(
        errors.select(*own, F.lit(True).alias("error")), allowMissingColumns=True)
    found = running(both, ["key"], [F.desc("ts"), "error", "partition", "offset"], {"next": F.min}).where("error")
    soon = F.col("next.ts") <= F.col("ts") + F.expr(f"INTERVAL {minutes} MINUTES")
    return found.select("partition", "offset", "key", *[F.when(soon, F.col(f"next.{c}")).alias(f"followup_{name}")
                                                       for c, name in (("partition", "partition"), ("offset", "offset"), ("ts", "at"))])


def component_latency(messages: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """``component, measured, p50, p95, p99``: exact percentiles of the first duration in each readable message.

    A percentile is the smallest duration that so many per cent don't exceed.
    Durations are counted per value first; the counts are then added up in order
    of duration, over as many tasks as the values fill.
    """
    took = F.regexp_extract("value", DURATION, 1)
    timed = readable_messages(messages).select("component", F.when(took != "", took.cast("bigint")).alias("took")).where("took is not null")
    counts = stored(timed.groupBy("component", "took").agg(F.count("*").alias("reached")), "duration_counts")
    reached = stored(running(counts, ["component"], ["took"], {"reached": F.sum}), "durations_reached")
    placed = join_hot(reached, reached.groupBy("component").agg(F.max("reached").alias("measured")), ["component"])
    return placed.groupBy("component", "measured").agg(
        *[F.min(F.when(F.col("reached") * 100 >= F.col("measured") * p, F.col("took"))).alias(f"p{p}") for p in percents])
