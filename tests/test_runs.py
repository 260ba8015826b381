"""Runs of messages followed live: late messages, reports and restarts. All messages are made up."""

import datetime as dt

from loglens.sources.tables import stream_files
from loglens.streaming import runs
from loglens.streaming.runner import run_to_end

MESSAGES = "key string, value string, ts timestamp"
ERROR = "2026-03-02 08:00:00 ERROR Disk: full"


def at(minute):
    return dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute)


def test_runs_reports_and_corrections_over_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "BATCHES_PER_SNAPSHOT", 2)
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    steps = [
        [("a", ERROR, at(0)), ("a", "x", at(60)), ("b", None, at(10)), (None, "x", at(5))],
        [("c", "x", at(500))],
        [("a", "x", at(121)), ("a", ERROR, at(200))],
        [("a", "x", at(61)), ("c", "x", at(900))],
    ]
    reports = []
    for i, rows in enumerate(steps):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(source)
        run_to_end(runs.start_runs(stream_files(spark, source, MESSAGES), out, checkpoint))
        new = runs.run_reports(spark, out).where(f"batch_id = {i}").drop("batch_id").collect()
        reports.append(sorted((r.key, r.run_start, r.run_end, r.messages, r.errors, r.withdrawn) for r in new))
    assert reports == [
        [],
        [("a", at(0), at(60), 2, 1, False), ("b", at(10), at(10), 1, 0, False)],
        [("a", at(121), at(121), 1, 0, False), ("a", at(200), at(200), 1, 1, False)],
        [("a", at(0), at(60), 2, 1, True), ("a", at(0), at(121), 4, 1, False), ("a", at(121), at(121), 1, 0, True), ("c", at(500), at(500), 1, 0, False)],
    ]
    assert sorted(map(tuple, runs.known_runs(spark, out).drop("reported").collect())) == [
        ("a", at(0), at(121), 4, 1), ("a", at(200), at(200), 1, 1), ("b", at(10), at(10), 1, 0), ("c", at(500), at(500), 1, 0), ("c", at(900), at(900), 1, 0)]
