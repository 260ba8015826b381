"""Streaming jobs over staged files: one file per micro-batch, late rows, restarts."""

import datetime as dt
import time

from pyspark.sql import functions as F

from loglens.sources.tables import stream_files
from loglens.streaming import searchlog as SS
from loglens.streaming import topics as TP
from loglens.streaming import wordcounts as W
from loglens.streaming.runner import run_to_end

LINE_SCHEMA = "seq bigint, received_at timestamp, sent_at timestamp, source string, line string"
T0 = dt.datetime(2024, 1, 1)

# Seconds after T0 and the line; each inner list is one file, so one micro-batch.
BATCHES = [
    [(1, "a b a"), (4, "b")],
    [(5, "a"), (12, "c")],
    [(21, "a")],
    [(2, "late"), (22, "c")],
]


def stage(spark, folder, batches):
    seq = 0
    for batch in batches:
        rows = []
        for sec, line in batch:
            t = T0 + dt.timedelta(seconds=sec)
            rows.append((seq, t, t, "feeder-01", line))
            seq += 1
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def as_counts(df, start="window_start"):
    return sorted((int((r[start] - T0).total_seconds()), r["word"], r["total"]) for r in df.collect())


def source(spark, folder):
    return stream_files(spark, folder, LINE_SCHEMA, max_files_per_trigger=1)


def test_interval_counts_keep_late_rows(spark, tmp_path):
    src = str(tmp_path / "in")
    stage(spark, src, BATCHES)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(W.start_interval_counts(source(spark, src), out, ck, "received_at", "5 seconds", "whitespace_char"))
    assert as_counts(W.interval_counts_result(spark, out)) == [
        (0, "a", 2), (0, "b", 2), (0, "late", 1), (5, "a", 1), (10, "c", 1), (20, "a", 1), (20, "c", 1)
    ]


def test_interval_counts_resume_without_double_counting(spark, tmp_path):
    src = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stage(spark, src, BATCHES[:2])
    run_to_end(W.start_interval_counts(source(spark, src), out, ck, "received_at", "1 hour", "space"))
    stage(spark, src, BATCHES[2:])
    run_to_end(W.start_interval_counts(source(spark, src), out, ck, "received_at", "1 hour", "space"))
    assert as_counts(W.interval_counts_result(spark, out)) == [(0, "a", 4), (0, "b", 2), (0, "c", 2), (0, "late", 1)]


def test_event_time_windows_drop_late_rows(spark, tmp_path):
    src = str(tmp_path / "in")
    stage(spark, src, BATCHES)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(W.start_event_time_windows(source(spark, src), out, ck, "sent_at", "5 seconds", "0 seconds"))
    closed = as_counts(W.event_time_windows_result(spark, out, ck, drain_open=False))
    assert closed == [(0, "a", 2), (0, "b", 2), (5, "a", 1), (10, "c", 1)]
    everything = as_counts(W.event_time_windows_result(spark, out, ck))
    assert everything == closed + [(20, "a", 1), (20, "c", 1)]


def test_running_counts_and_snapshots(spark, tmp_path):
    src = str(tmp_path / "in")
    stage(spark, src, BATCHES)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(W.start_running_counts(source(spark, src), out, ck, "normalized"))
    expected = [("a", 4), ("b", 2), ("c", 2), ("late", 1)]
    assert sorted(tuple(r) for r in W.latest_counts(spark, out).collect()) == expected
    updates = spark.read.parquet(f"{out}/updates")
    assert updates.select("batch_id").distinct().count() == 4
    snap_out, snap_ck = str(tmp_path / "snap"), str(tmp_path / "snap_ck")
    run_to_end(W.start_count_snapshots(source(spark, src), snap_out, snap_ck))
    assert sorted(tuple(r) for r in W.last_snapshot(spark, snap_out).collect()) == expected
    first = spark.read.parquet(f"{snap_out}/snapshots").where(F.col("batch_id") == 1)
    assert sorted((r["word"], r["total"]) for r in first.collect()) == [("a", 3), ("b", 2), ("c", 1)]


def test_running_counts_resume(spark, tmp_path):
    src = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stage(spark, src, BATCHES[:3])
    run_to_end(W.start_running_counts(source(spark, src), out, ck, "normalized"))
    stage(spark, src, BATCHES[3:])
    run_to_end(W.start_running_counts(source(spark, src), out, ck, "normalized"))
    assert sorted(tuple(r) for r in W.latest_counts(spark, out).collect()) == [("a", 4), ("b", 2), ("c", 2), ("late", 1)]


LOG_SCHEMA = "file_name string, byte_offset bigint, line string"
LOG_BATCHES = [
    [("f1", 0, "u1\t[tea]\tx"), ("f1", 10, "u2\t[tea]"), ("f1", 20, "u1 x")],
    [("f2", 0, "u1\t[tea]\ty"), ("f2", 10, "u3\t[milk]"), ("f2", 20, "")],
    [("f3", 0, "u2\t[milk]"), ("f3", 10, "u2\t[tea]")],
]


def stage_log(spark, folder, batches):
    for batch in batches:
        spark.createDataFrame(batch, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_search_log_streams_resume(spark, tmp_path):
    src = str(tmp_path / "in")
    stage_log(spark, src, LOG_BATCHES[:2])

    def run_all():
        s = stream_files(spark, src, LOG_SCHEMA, max_files_per_trigger=1)
        run_to_end(SS.start_ingest(s, str(tmp_path / "ingest"), str(tmp_path / "ck_ingest")))
        run_to_end(*SS.start_distinct_searches(s, str(tmp_path / "distinct"), str(tmp_path / "ck_distinct")))
        run_to_end(*SS.start_keyword_counts(s, str(tmp_path / "counts"), str(tmp_path / "ck_counts")))
        run_to_end(SS.start_hot_keywords(s, str(tmp_path / "hot"), str(tmp_path / "ck_hot"), k=1))

    run_all()
    stage_log(spark, src, LOG_BATCHES[2:])
    run_all()
    ingested = sorted(tuple(r) for r in SS.ingested_rows(spark, str(tmp_path / "ingest")).collect())
    assert len(ingested) == 6 and ingested[0] == ("f1", 0, "u1", "tea")
    rejects = spark.read.parquet(str(tmp_path / "ingest" / "rejects")).collect()
    assert [(r["file_name"], r["byte_offset"], r["reason"]) for r in rejects] == [("f1", 20, "short_keyword")]
    pairs = sorted(tuple(r) for r in SS.distinct_searches_result(spark, str(tmp_path / "distinct")).collect())
    assert pairs == [("u1", "tea"), ("u2", "milk"), ("u2", "tea"), ("u3", "milk")]
    counts = sorted(tuple(r) for r in SS.keyword_counts_result(spark, str(tmp_path / "counts")).collect())
    assert counts == [("milk", 2), ("tea", 2)]
    assert [tuple(r) for r in SS.hot_keywords_result(spark, str(tmp_path / "hot")).collect()] == [("tea", 2)]
    side = spark.read.parquet(str(tmp_path / "distinct" / "rejects")).count()
    assert side == 1


MSG_SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def test_topic_batches_totals_and_preview(spark, tmp_path):
    rows = [
        ("t", 0, 0, "1", "a b", T0 + dt.timedelta(seconds=1)),
        ("t", 0, 1, "1", "a b", T0 + dt.timedelta(seconds=2)),
        ("t", 1, 0, None, None, T0 + dt.timedelta(seconds=4)),
        ("t", 1, 1, "2", "", T0 + dt.timedelta(seconds=7)),
        ("t", 1, 2, "2", " x  y z w v u t s r q p ", T0 + dt.timedelta(seconds=8)),
    ]
    src = str(tmp_path / "in")
    spark.createDataFrame(rows, MSG_SCHEMA).coalesce(1).write.parquet(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(TP.start_topic_batch_counts(stream_files(spark, src, MSG_SCHEMA), out, ck))
    totals = sorted((int((r[0] - T0).total_seconds()), r[1]) for r in TP.topic_batch_totals_result(spark, out).collect())
    assert totals == [(0, 4), (3, 0), (6, 14)]
    counts = {(int((r[0] - T0).total_seconds()), r[1]): r[2] for r in TP.topic_batch_counts_result(spark, out).collect()}
    assert counts[(0, "a")] == 2 and counts[(6, "")] == 3
    preview = TP.topic_batch_preview_result(spark, out).collect()
    per_batch = {}
    for r in preview:
        per_batch[int((r[0] - T0).total_seconds())] = per_batch.get(int((r[0] - T0).total_seconds()), 0) + 1
    assert per_batch == {0: 4, 6: 10}


# Made-up sentences, once each: 20 words, 14 of them distinct.
SENTENCES = [
    "green kettles hum at dawn",
    "at noon the kettles rest",
    "the lamps hum and rest",
    "nobody counts green lamps twice",
]


def test_running_counts_of_sentences(spark, tmp_path):
    src = str(tmp_path / "in")
    stage(spark, src, [[(i, s)] for i, s in enumerate(SENTENCES)])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(W.start_running_counts(source(spark, src), out, ck, "normalized"))
    counts = dict(W.latest_counts(spark, out).collect())
    assert sum(counts.values()) == 20 and len(counts) == 13
    assert (counts["the"], counts["and"], counts["kettles"]) == (2, 1, 2)


# A made-up log line that ends in the message number, for numbers 1000 to 9999: 7 tokens each.
MESSAGE_TEMPLATE = "WARN Courier: parcel held at depot "


def test_numbered_messages_token_counts(spark, tmp_path):
    src = str(tmp_path / "in")
    msgs = spark.range(1000, 10000).select(
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.col("id").cast("string").alias("key"),
        F.concat(F.lit(MESSAGE_TEMPLATE), F.col("id").cast("string")).alias("value"),
        (F.lit(T0).cast("timestamp") + F.make_interval(secs=F.col("id") - 1000)).alias("ts"),
    )
    msgs.coalesce(2).write.parquet(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(W.start_running_counts(stream_files(spark, src, MSG_SCHEMA), out, ck, "space", "value"))
    counts = dict(W.latest_counts(spark, out).collect())
    assert sum(counts.values()) == 63_000 and len(counts) == 9_006 and counts["parcel"] == 9_000
    batch_out, batch_ck = str(tmp_path / "b"), str(tmp_path / "bck")
    run_to_end(TP.start_topic_batch_counts(stream_files(spark, src, MSG_SCHEMA), batch_out, batch_ck))
    assert TP.topic_batch_totals_result(spark, batch_out).agg(F.sum("tokens")).first()[0] == 63_000


def test_event_time_windows_resume_without_duplicates(spark, tmp_path):
    src = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stage(spark, src, BATCHES[:2])
    run_to_end(W.start_event_time_windows(source(spark, src), out, ck, "sent_at", "5 seconds", "0 seconds"))
    stage(spark, src, BATCHES[2:])
    run_to_end(W.start_event_time_windows(source(spark, src), out, ck, "sent_at", "5 seconds", "0 seconds"))
    closed = as_counts(W.event_time_windows_result(spark, out, ck, drain_open=False))
    assert closed == [(0, "a", 2), (0, "b", 2), (5, "a", 1), (10, "c", 1)]


def test_topic_replay_resumes_once_per_message(spark, tmp_path):
    src = str(tmp_path / "in")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    first = [("t", 0, i, str(i), f"m{i}", T0 + dt.timedelta(seconds=i)) for i in range(3)]
    second = [("t", 0, i, None if i == 4 else str(i), f"m{i}", T0 + dt.timedelta(seconds=i)) for i in range(3, 6)]
    spark.createDataFrame(first, MSG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run_to_end(TP.start_replay(stream_files(spark, src, MSG_SCHEMA), out, ck))
    time.sleep(0.05)
    spark.createDataFrame(second, MSG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    run_to_end(TP.start_replay(stream_files(spark, src, MSG_SCHEMA), out, ck))
    got = sorted(tuple(r) for r in TP.replay_result(spark, out).collect())
    assert [r[2] for r in got] == [0, 1, 2, 3, 4, 5] and got[4][3] is None



def test_hot_keyword_list_follows_changed_totals(spark, tmp_path):
    # Totals grow across batches and overtake each other; the list must always be the exact top 2.
    batches = [
        [("f1", 0, "a\t[x]"), ("f1", 1, "b\t[x]"), ("f1", 2, "a\t[y]")],
        [("f2", 0, "b\t[y]"), ("f2", 1, "c\t[y]"), ("f2", 2, "a\t[z]")],
        [("f3", 0, "b\t[z]"), ("f3", 1, "c\t[z]"), ("f3", 2, "d\t[z]"), ("f3", 3, "e\t[w]")],
    ]
    src = str(tmp_path / "in")
    stage_log(spark, src, batches)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_to_end(SS.start_hot_keywords(stream_files(spark, src, LOG_SCHEMA, max_files_per_trigger=1), out, ck, k=2))
    tops = spark.read.parquet(f"{out}/top")
    per_batch = {
        b: [(r["keyword"], r["total"]) for r in tops.where(F.col("batch_id") == b).orderBy(F.desc("total"), F.desc("keyword")).collect()]
        for b in range(3)
    }
    assert per_batch == {0: [("x", 2), ("y", 1)], 1: [("y", 3), ("x", 2)], 2: [("z", 4), ("y", 3)]}


def test_every_second_of_a_batch_gets_its_own_list(spark, tmp_path, capsys):
    src, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    # One micro-batch brings two whole seconds and the start of a third.
    stage(spark, src, [[(0, "a a b"), (1, "c d d"), (2, "e")]])
    run_to_end(W.start_top_words(source(spark, src), ck, "received_at", "1 second", "space"))
    printed = [line.split("  ")[1] for line in capsys.readouterr().out.splitlines() if " : " in line]
    assert printed == ["a : 2", "b : 1", "d : 2", "c : 1"]
