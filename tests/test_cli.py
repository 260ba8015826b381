"""The command-line runner lists every job and writes a job's result."""

from loglens.__main__ import jobs, main


def test_lists_jobs(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "pagerank" in out and "keyword_counts" in out and "running_word_counts" in out
    assert len(jobs()) >= 60


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "busiest")
    main(["busiest_times", sf0001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 10 and rows[0]["time"] == "20:00:00"


def test_runs_a_job_on_text_files_into_a_table(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    # Made-up search log lines.
    (tmp_path / "logs" / "a.log").write_text("u1\t[tea]\t1 1\tx\nu2\t[tea]\t1 1\tx\nu1\t[rye]\t1 1\tx\n")
    table = str(tmp_path / "key_word")
    for _ in range(2):
        main(["hot_keywords_report", "--text", f"search_log={tmp_path}/logs", "--set", "k=1", "--set", f"table={table}"])
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("tea", 2)] * 2
