"""Search sessions, related keywords, key terms and error rates on small made-up rows."""

from datetime import datetime

import pytest

from loglens.operators import searchlog as S
from loglens.operators import text as X
from loglens.operators import timelog as T
from loglens.streaming import topics as TP
from loglens.streaming.runner import run_to_end

LINES = "file_name string, byte_offset bigint, line string"


def test_sessions_end_after_thirty_quiet_minutes(spark):
    items = [
        ("02", "23:50:00 ann [tea]"), ("03", "0:20:00.000 ann"), ("03", "00:50:00.000001 ann [rye]"), ("03", "00:50:00.000001 ann [rye]"),
        ("03", "8:00:00 Ann"), ("03", "24:00:00 ann x"), ("03", "09:00:00"), ("32", "09:00:00 ann x"), ("03", ""),
    ]
    lines = spark.createDataFrame([(f"log/dt=2026-03-{d}/a.log", i, line) for i, (d, line) in enumerate(items)], LINES)
    got = sorted(tuple(r) for r in T.search_sessions(T.timed_searches(lines)).collect())
    assert got == [
        ("Ann", datetime(2026, 3, 3, 8), datetime(2026, 3, 3, 8), 1),
        ("ann", datetime(2026, 3, 2, 23, 50), datetime(2026, 3, 3, 0, 20), 2),
        ("ann", datetime(2026, 3, 3, 0, 50, 0, 1), datetime(2026, 3, 3, 0, 50, 0, 1), 2),
    ]
    assert T.search_sessions(T.timed_searches(lines.limit(0))).count() == 0


def test_related_keywords_need_enough_shared_actors(spark):
    searches = [("a", "tea"), ("a", "tea"), ("a", "rye"), ("b", "tea"), ("b", "rye"), ("c", "tea"), ("c", "oat"), ("d", "oat")]
    pairs = spark.createDataFrame(searches, "actor string, keyword string")
    got = {(r.keyword, r.related): (r.actors, r.confidence, r.lift) for r in S.related_keywords(pairs, one_in=2).collect()}
    assert got == {("tea", "rye"): (2, pytest.approx(2 / 3), pytest.approx(4 / 3)), ("rye", "tea"): (2, 1.0, pytest.approx(4 / 3))}
    assert len(S.related_keywords(pairs).collect()) == 4
    assert S.related_keywords(pairs.limit(0)).count() == 0


def test_key_terms_of_each_document(spark):
    rows = [("a", 1, "the Oak oak elm"), ("a", 2, "THE fir"), ("b", 1, "the elm"), ("c", 1, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = [(r.file_name, r.word) for r in X.key_terms(lines, 2).orderBy("file_name", "word").collect()]
    assert got == [("a", "fir"), ("a", "oak"), ("b", "elm"), ("b", "the")]
    assert X.key_terms(lines.limit(0)).count() == 0


def test_error_rates_resume_and_set_unreadable_messages_aside(spark, tmp_path):
    schema = "topic string, partition int, offset bigint, value string"
    out, checkpoint, source = str(tmp_path / "out"), str(tmp_path / "checkpoint"), str(tmp_path / "in")
    batches = [
        ["2026-03-02 10:59:59 ERROR Cache: lost\nERROR x", "2026-03-02 10:00:00 INFO Cache: fine", None, "2026-02-30 10:00:00 INFO Cache: no such day"],
        ["2026-03-02 10:30:00 INFO Cache: late", "2026-03-02 11:00:00 ERROR cache: other", "2026-03-02  11:00:00 INFO Cache: two spaces"],
    ]
    for number, values in enumerate(batches):
        spark.createDataFrame([("t", number, i, v) for i, v in enumerate(values)], schema).coalesce(1).write.mode("append").parquet(source)
        run_to_end(TP.start_error_rates(spark.readStream.schema(schema).parquet(source), out, checkpoint))
    got = sorted(tuple(r) for r in TP.error_rates_result(spark, out).collect())
    assert got == [(datetime(2026, 3, 2, 10), "Cache", 3, 1, pytest.approx(1 / 3)), (datetime(2026, 3, 2, 11), "cache", 1, 1, 1.0)]
    assert sorted((r.partition, r.offset) for r in TP.unreadable_messages(spark, out).collect()) == [(0, 2), (0, 3), (1, 2)]
