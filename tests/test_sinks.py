"""Sink round trips: delimited text, tuple text, SequenceFile, versioned tables."""

import pytest
from pyspark.errors import PySparkException

from loglens.operators.merge import replace_matching
from loglens.sources import sinks


def test_delimited_round_trip_and_rerun_fails(spark, tmp_path):
    df = spark.createDataFrame([("b", 2), ("a", 10), ("c", 1)], "keyword string, total bigint")
    path = str(tmp_path / "out")
    sinks.write_delimited(df, path, sort_by=["keyword"])
    back = sinks.read_delimited(spark, path, ["keyword", "total"])
    assert [tuple(r) for r in back.collect()] == [("a", "10"), ("b", "2"), ("c", "1")]
    with pytest.raises(PySparkException):
        sinks.write_delimited(df, path)


def test_tuple_text_replaces(spark, tmp_path):
    path = str(tmp_path / "out")
    sinks.write_tuple_text(spark.createDataFrame([("x,y", 3)], "word string, total bigint"), path, "word", "total")
    assert [r[0] for r in spark.read.text(path).collect()] == ["(x,y,3)"]
    sinks.write_tuple_text(spark.createDataFrame([("z", 4)], "word string, total bigint"), path, "word", "total")
    assert [r[0] for r in spark.read.text(path).collect()] == ["(z,4)"]


def test_batch_outputs_are_written_once(spark, tmp_path):
    from loglens.streaming.batches import read_batches, write_batch

    path = str(tmp_path / "batches")
    write_batch(spark.createDataFrame([("a", 1)], "word string, total bigint"), path, 0)
    # A replay of batch 0 (same input) is skipped; batch 1 is new.
    write_batch(spark.createDataFrame([("a", 1)], "word string, total bigint"), path, 0)
    write_batch(spark.createDataFrame([("b", 2)], "word string, total bigint"), path, 1)
    got = sorted(tuple(r) for r in read_batches(spark, path, "word string, total bigint").collect())
    assert got == [("a", 1, 0), ("b", 2, 1)]


def test_sequence_file_round_trip_and_range_check(spark, tmp_path):
    df = spark.createDataFrame([("", 3), ("a", 2147483647)], "word string, total bigint")
    path = str(tmp_path / "seq")
    sinks.write_sequence_file(df, path)
    assert sorted(tuple(r) for r in sinks.read_sequence_file(spark, path).collect()) == [("", 3), ("a", 2147483647)]
    big = spark.createDataFrame([("a", 1), ("b", 2147483648)], "word string, total bigint")
    with pytest.raises(Exception, match="32-bit"):
        sinks.write_sequence_file(big, str(tmp_path / "seq2"))


def test_versioned_table_replace_is_idempotent(spark, tmp_path):
    existing = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", None), (None, 5), ("c", 3)], "word string, total int"
    )
    new = spark.createDataFrame([("a", 9), ("d", 4)], "word string, total int")
    root = str(tmp_path / "key_word")

    def ordered(rows):
        return sorted(rows, key=lambda t: (t[0] is None, t[0] or "", t[1] is None, t[1] or 0))

    sinks.replace_versioned_table(spark, replace_matching(existing, new, "word"), root)
    once = ordered(tuple(r) for r in sinks.read_versioned_table(spark, root).collect())
    sinks.replace_versioned_table(spark, replace_matching(sinks.read_versioned_table(spark, root), new, "word"), root)
    twice = ordered(tuple(r) for r in sinks.read_versioned_table(spark, root).collect())
    assert once == twice
    assert once == ordered([("a", 9), ("b", None), (None, 5), ("c", 3), ("d", 4)])


def test_upsert_job_rerun_leaves_table_unchanged(spark, sf0001, tmp_path):
    from loglens.plans.searchlog import run_upsert_hot_keywords
    from loglens.sources.tables import read_table

    table = str(tmp_path / "key_word")
    sinks.replace_versioned_table(spark, read_table(spark, sf0001, "key_word"), table)
    log = read_table(spark, sf0001, "search_log")
    run_upsert_hot_keywords(spark, log, table)
    once = sorted(map(str, sinks.read_versioned_table(spark, table).collect()))
    run_upsert_hot_keywords(spark, log, table)
    twice = sorted(map(str, sinks.read_versioned_table(spark, table).collect()))
    assert once == twice and len(once) > 0


def test_read_lines_keeps_empty_lines(spark, tmp_path):
    from loglens.operators import searchlog as S
    from loglens.sources.lines import read_lines

    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_bytes(b"u1\t[tea]\r\n\r\nu2 [milk]\nu3\t[x]\n")
    (folder / "b.log").write_bytes(b"u4\t[new york]\ru5")
    lines = read_lines(spark, str(folder))
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line"]) for r in lines.collect())
    assert got == [
        ("a.log", ""), ("a.log", "u1\t[tea]"), ("a.log", "u2 [milk]"), ("a.log", "u3\t[x]"),
        ("b.log", "u4\t[new york]"), ("b.log", "u5"),
    ]
    pairs = sorted(tuple(r) for r in S.distinct_searches(S.good_searches(lines)).collect())
    assert pairs == [("u1", "tea"), ("u2", "milk"), ("u3", "x"), ("u4", "ne")]
    rejects = [(r["file_name"].rsplit("/", 1)[-1], r["byte_offset"], r["reason"]) for r in S.search_log_rejects(lines).collect()]
    assert rejects == [("b.log", 14, "missing_keyword")]


def test_leftovers_of_a_stopped_attempt_do_not_count(spark, tmp_path):
    from loglens.streaming.batches import latest_batch, read_batch, read_batches, write_batch

    schema, path = "word string, total bigint", str(tmp_path / "batches")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    rows.limit(1).write.parquet(f"{path}/batch_id=0/attempt=stopped")
    assert read_batches(spark, path, schema).count() == 0
    for _ in range(2):
        write_batch(rows, path, 0)
    assert sorted(tuple(r) for r in read_batches(spark, path, schema).collect()) == [("a", 1, 0), ("b", 2, 0)]
    assert latest_batch(spark, path, schema).count() == 2
    with pytest.raises(FileNotFoundError):
        read_batch(spark, path, schema, 1)


def test_a_failed_version_does_not_block_the_next(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1)], "word string, total int")
    sinks.replace_versioned_table(spark, rows, root)
    (tmp_path / "table" / "v-00000002").mkdir()
    assert sinks.read_versioned_table(spark, root).count() == 1
    sinks.replace_versioned_table(spark, rows.unionAll(rows), root)
    assert sinks.read_versioned_table(spark, root).count() == 2


def test_every_run_appends_its_rows_again(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "word string, total int")
    table, out = str(tmp_path / "table"), str(tmp_path / "out")
    for _ in range(2):
        assert sinks.append_once(rows, rows.limit(0), table, out, "word VARCHAR(9), total INT").columns == ["word", "total"]
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("a", 1)] * 2


def test_database_merge_touches_only_staged_keys():
    assert sinks.merge_statements("key_word", "staged", "word", ["word", "total"]) == [
        "DELETE FROM key_word WHERE word IN (SELECT word FROM staged)",
        "INSERT INTO key_word (word, total) SELECT word, total FROM staged",
    ]


def test_lines_have_byte_offsets_in_any_split(spark, tmp_path):
    from loglens.sources.lines import read_lines

    data = "é one\n\nthree\r\nfour\rfive\r\r\n" + "".join(f"line {i} ü\n" for i in range(400)) + "last"
    (tmp_path / "a.log").write_bytes(data.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = sorted((r.byte_offset, r.line) for r in read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want, at = [], 0
    for line in data.encode().splitlines(keepends=True):
        want.append((at, line.rstrip(b"\r\n").decode()))
        at += len(line)
    assert got == want
