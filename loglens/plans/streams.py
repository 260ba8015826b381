"""Streaming jobs run over the stored tables replayed as file streams.

Each function starts the job's stream query (or queries) on the table's files
with a catch-up trigger, waits until all input is processed, and returns the
job's final result. Live deployments start the same jobs from
``loglens.streaming`` on a socket or topic source with a processing-time
trigger and the same checkpoint folder across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.session import new_work_dir, stored
from loglens.sources.sinks import write_topic
from loglens.sources.tables import read_table, stage_by_time, stream_table
from loglens.streaming import runs as RN
from loglens.streaming import searchlog as SS
from loglens.streaming import topics as TP
from loglens.streaming import wordcounts as W
from loglens.streaming.runner import run_to_end


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_work_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


# --- line stream -----------------------------------------------------------


def _interval_job(spark, tables_dir, job, time_col, size, kind, start_name="window_start", table="socket_lines", text_col="line"):
    """Count per interval to the end of the input, then write each interval's result once and return it.

    Every interval is closed when the input ends, so no row is too late.
    """
    out, ck = _dirs(spark, job)
    run_to_end(W.start_interval_counts(stream_table(spark, tables_dir, table), out, ck, time_col, size, kind, text_col, start_name))
    return stored(W.interval_counts_result(spark, out, start_name), job)


def socket_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space tokens counted within each one-second batch of arrival time; prints each batch's ten most frequent."""
    counts = _interval_job(spark, tables_dir, "socket_batch_word_counts", "received_at", "1 second", "space", "batch_start")
    W.print_top(W.top_per_interval(counts, "batch_start", 10), "batch_start")
    return counts


def socket_batch_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent single-space tokens of each one-second batch."""
    counts = _interval_job(spark, tables_dir, "socket_batch_top_words", "received_at", "1 second", "space", "batch_start")
    return W.top_per_interval(counts, "batch_start", 10)


def socket_window_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-character white-space tokens per 5-second tumbling window of arrival time."""
    return _interval_job(spark, tables_dir, "socket_window_word_counts", "received_at", "5 seconds", "whitespace_char")


def socket_window_word_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-character white-space tokens per one-hour tumbling window of arrival time."""
    return _interval_job(spark, tables_dir, "socket_window_word_counts_hourly", "received_at", "1 hour", "whitespace_char")


def sent_time_window_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second window of the sender's event time, late rows included."""
    return _interval_job(spark, tables_dir, "sent_time_window_word_counts", "sent_at", "5 seconds", "whitespace_char")


def event_time_window_word_counts(spark: SparkSession, tables_dir: str, steps: int = 16) -> DataFrame:
    """Per 5-second window of sender time with a zero-delay watermark: late rows are dropped.

    The lines are replayed in order of arrival, in ``steps`` micro-batches of
    equal time. Spark moves the watermark between micro-batches, so a row is
    dropped if its window had closed before the last one began.
    """
    out, ck = _dirs(spark, "event_time_window_word_counts")
    lines = read_table(spark, tables_dir, "socket_lines")
    arrivals = stage_by_time(lines, "received_at", f"{out}/arrivals", steps)
    run_to_end(W.start_event_time_windows(arrivals, out, ck, "sent_at", "5 seconds", "0 seconds"))
    return W.event_time_windows_result(spark, out, ck)


def running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative counts of normalised tokens kept as fault-tolerant state."""
    out, ck = _dirs(spark, "running_word_counts")
    run_to_end(W.start_running_counts(stream_table(spark, tables_dir, "socket_lines"), out, ck, "normalized"))
    return W.latest_counts(spark, out)


def running_count_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last complete snapshot of running normalised-token counts."""
    out, ck = _dirs(spark, "running_count_snapshots")
    run_to_end(W.start_count_snapshots(stream_table(spark, tables_dir, "socket_lines"), out, ck, "normalized"))
    return W.last_snapshot(spark, out)


# --- search log streams ----------------------------------------------------


def ingest_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good search-log lines landed once each with file and offset."""
    out, ck = _dirs(spark, "ingest_search_log")
    run_to_end(SS.start_ingest(stream_table(spark, tables_dir, "search_log"), out, ck))
    return SS.ingested_rows(spark, out)


def stream_distinct_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (actor, keyword) pair emitted once, the first time it is seen."""
    out, ck = _dirs(spark, "stream_distinct_searches")
    run_to_end(*SS.start_distinct_searches(stream_table(spark, tables_dir, "search_log"), out, ck))
    return SS.distinct_searches_result(spark, out)


def stream_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct-actor totals per keyword."""
    out, ck = _dirs(spark, "stream_keyword_counts")
    run_to_end(*SS.start_keyword_counts(stream_table(spark, tables_dir, "search_log"), out, ck))
    return SS.keyword_counts_result(spark, out)


def stream_hot_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top 100 keywords by distinct actors, maintained as the log streams in."""
    out, ck = _dirs(spark, "stream_hot_keywords")
    run_to_end(SS.start_hot_keywords(stream_table(spark, tables_dir, "search_log"), out, ck))
    return SS.hot_keywords_result(spark, out)


def stream_time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lines per exact time label of the timed log."""
    out, ck = _dirs(spark, "stream_time_counts")
    run_to_end(*SS.start_time_counts(stream_table(spark, tables_dir, "time_log"), out, ck))
    return SS.time_counts_result(spark, out)


# --- topic streams ---------------------------------------------------------


def _topic_batches(spark: SparkSession, tables_dir: str, job: str) -> str:
    out, ck = _dirs(spark, job)
    run_to_end(TP.start_topic_batch_counts(stream_table(spark, tables_dir, "topic_messages"), out, ck))
    return out


def topic_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space tokens of message values counted per 3-second batch of broker time."""
    return TP.topic_batch_counts_result(spark, _topic_batches(spark, tables_dir, "topic_batch_word_counts"))


def topic_batch_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens (not messages) in each 3-second batch."""
    return TP.topic_batch_totals_result(spark, _topic_batches(spark, tables_dir, "topic_batch_token_totals"))


def topic_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten token occurrences shown for each 3-second batch."""
    return TP.topic_batch_preview_result(spark, _topic_batches(spark, tables_dir, "topic_batch_preview"))


def topic_running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative single-space token counts over all message values."""
    out, ck = _dirs(spark, "topic_running_word_counts")
    run_to_end(W.start_running_counts(stream_table(spark, tables_dir, "topic_messages"), out, ck, "space", "value"))
    return W.latest_counts(spark, out)


def topic_window_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-character white-space tokens per 5-second window of broker time, every message counted."""
    return _interval_job(spark, tables_dir, "topic_window_word_counts", "ts", "5 seconds", "whitespace_char",
                         table="topic_messages", text_col="value")


def replay_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message from the earliest offsets, written once each."""
    out, ck = _dirs(spark, "replay_messages")
    run_to_end(TP.start_replay(stream_table(spark, tables_dir, "topic_messages"), out, ck))
    return TP.replay_result(spark, out)


def publish_messages(spark: SparkSession, tables_dir: str, brokers: str | None = None, topic: str | None = None) -> DataFrame:
    """Send one keyed message per line to a topic; returns the messages.

    Without brokers and a topic they are only returned.
    """
    messages = TP.messages_for_publish(read_table(spark, tables_dir, "socket_lines"))
    if brokers and topic:
        write_topic(messages, brokers, topic)
    return messages


def component_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of errors among each component's log messages."""
    out, ck = _dirs(spark, "component_error_rates")
    run_to_end(TP.start_error_rates(stream_table(spark, tables_dir, "topic_messages"), out, ck))
    return TP.error_rates_result(spark, out)


def error_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each application error, the first job event with the same key in the 15 minutes after it."""
    out, ck = _dirs(spark, "error_followups")
    run_to_end(TP.start_followups(stream_table(spark, tables_dir, "topic_messages"), out, ck))
    return TP.followups_result(spark, out)


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's messages in runs that end after an hour without one, with their errors."""
    out, ck = _dirs(spark, "job_runs")
    run_to_end(RN.start_runs(stream_table(spark, tables_dir, "topic_messages"), out, ck))
    return RN.known_runs(spark, out).select(*RN.RUN)
