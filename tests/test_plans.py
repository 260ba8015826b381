"""Plan shapes: no Python evaluation, bounded top-k, pushed filters and pruned columns."""

from pyspark.sql import functions as F

from loglens.operators import searchlog as S
from loglens.plans import countfiles, graph, searchlog, text, timelog
from loglens.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf0001):
    for df in (
        searchlog.keyword_search_counts(spark, sf0001),
        searchlog.actor_keyword_counts(spark, sf0001),
        text.text_token_totals(spark, sf0001),
        text.word_count_whitespace(spark, sf0001),
        text.word_count_normalized(spark, sf0001),
        timelog.busiest_times(spark, sf0001),
        countfiles.count_file_rejects(spark, sf0001),
        graph.link_in_degrees(spark, sf0001),
    ):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p, p


def test_top_k_plans_take_ordered(spark, sf0001):
    for df in (searchlog.hot_keywords_keep_ties(spark, sf0001), timelog.busiest_times(spark, sf0001)):
        assert "TakeOrderedAndProject" in plan(df)


def test_search_log_scan_reads_only_the_line(spark, sf0001):
    p = plan(S.keyword_counts(S.good_searches(read_table(spark, sf0001, "search_log"))))
    assert "ReadSchema: struct<line:string>" in p


def test_scale_conf_sizes_partitions_from_input():
    from loglens.session import scale_conf

    big = scale_conf(100 * 2**40, total_cores=4000)
    assert int(big["spark.sql.shuffle.partitions"]) == 204800
    assert int(scale_conf(10 * 2**20, total_cores=8)["spark.sql.shuffle.partitions"]) == 16


def test_in_degree_distinct_shuffles_on_the_pair_first(spark, sf0001):
    p = plan(graph.link_in_degrees(spark, sf0001))
    # The first shuffle hashes (target, source) pairs, so a hub target spreads over tasks.
    first = p.rindex("Exchange hashpartitioning(")
    assert "src" in p[first:].split("\n")[0] and "node" in p[first:].split("\n")[0]


def test_retry_join_hashes_on_message_position(spark, sf0001):
    from loglens.plans import messages

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(messages.dedupe_topic_retries(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Window" not in p and "LeftAnti" in p
    assert "hashpartitioning(topic" in p and "offset" in p.split("hashpartitioning(topic", 1)[1].split(")")[0]


def test_per_group_top_n_limits_before_the_shuffle(spark):
    from loglens.operators.ranking import top_n_per_group

    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    top = top_n_per_group(df, ["g"], [F.desc("v")], 5)
    assert sorted(r["v"] for r in top.collect())[:3] == [985, 986, 987]
    p = plan(top)
    assert p.index("WindowGroupLimit") < p.index("Exchange hashpartitioning(g") < p.rindex("WindowGroupLimit")
