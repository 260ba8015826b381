"""Every job's result against the DuckDB SQL that states it, on the stored tables."""

import os

import pytest

from loglens.plans import countfiles, graph, messages, searchlog, streams, text, timelog
from loglens.plans import countfiles_sql as cf_sql
from loglens.plans import graph_sql, messages_sql, searchlog_sql, streams_sql, text_sql, timelog_sql
from loglens.testing import compare, duckdb_rows

# (job, SQL, rows ordered)
CASES = {
    "pagerank": (graph.pagerank, graph_sql.PAGERANK_TEN_ROUNDS_SQL, True),
    "pagerank_one_round": (graph.pagerank_one_round, graph_sql.PAGERANK_ONE_ROUND_SQL, False),
    "pagerank_top_nodes": (graph.pagerank_top_nodes, graph_sql.PAGERANK_TOP_TEN_SQL, True),
    "adjacency_edges": (graph.adjacency_edges, graph_sql.ADJACENCY_EDGES_SQL, False),
    "link_in_degrees": (graph.link_in_degrees, graph_sql.LINK_IN_DEGREES_SQL, False),
    "dangling_targets": (graph.dangling_targets, graph_sql.DANGLING_TARGETS_SQL, False),
    "clean_search_log": (searchlog.clean_search_log, searchlog_sql.DISTINCT_SEARCHES_SQL, False),
    "search_log_rejects": (searchlog.search_log_rejects, searchlog_sql.SEARCH_LOG_REJECTS_SQL, False),
    "keyword_counts": (searchlog.keyword_counts, searchlog_sql.KEYWORD_DISTINCT_ACTORS_SQL, False),
    "keyword_search_counts": (searchlog.keyword_search_counts, searchlog_sql.KEYWORD_SEARCHES_SQL, False),
    "actor_keyword_counts": (searchlog.actor_keyword_counts, searchlog_sql.ACTOR_DISTINCT_KEYWORDS_SQL, False),
    "average_keyword_length": (searchlog.average_keyword_length, searchlog_sql.AVERAGE_KEYWORD_LENGTH_SQL, False),
    "hot_keywords_report": (searchlog.hot_keywords_report, searchlog_sql.HOT_KEYWORDS_ONE_PER_TOTAL_SQL, True),
    "hot_keywords_keep_ties": (searchlog.hot_keywords_keep_ties, searchlog_sql.HOT_KEYWORDS_KEEP_TIES_SQL, True),
    "upsert_hot_keywords": (searchlog.upsert_hot_keywords, searchlog_sql.KEY_WORD_AFTER_UPSERT_SQL, False),
    "daily_hot_keywords": (searchlog.daily_hot_keywords, searchlog_sql.DAILY_HOT_KEYWORDS_SQL, False),
    "heavy_actors": (searchlog.heavy_actors, searchlog_sql.HEAVY_ACTORS_SQL, False),
    "related_keywords": (searchlog.related_keywords, searchlog_sql.RELATED_KEYWORDS_SQL, False),
    "ingest_search_log": (streams.ingest_search_log, searchlog_sql.INGESTED_SEARCHES_SQL, False),
    "stream_distinct_searches": (streams.stream_distinct_searches, streams_sql.STREAM_DISTINCT_SEARCHES_SQL, False),
    "stream_keyword_counts": (streams.stream_keyword_counts, streams_sql.STREAM_KEYWORD_COUNTS_SQL, False),
    "stream_hot_keywords": (streams.stream_hot_keywords, streams_sql.STREAM_HOT_KEYWORDS_SQL, True),
    "stream_time_counts": (streams.stream_time_counts, timelog_sql.TIME_LABEL_COUNTS_SQL, False),
    "socket_batch_word_counts": (streams.socket_batch_word_counts, streams_sql.SECOND_BATCH_WORD_COUNTS_SQL, False),
    "socket_batch_top_words": (streams.socket_batch_top_words, streams_sql.SECOND_BATCH_TOP_WORDS_SQL, False),
    "socket_window_word_counts": (streams.socket_window_word_counts, streams_sql.ARRIVAL_WINDOW_WORD_COUNTS_SQL, False),
    "socket_window_word_counts_hourly": (
        streams.socket_window_word_counts_hourly, streams_sql.ARRIVAL_HOUR_WORD_COUNTS_SQL, False
    ),
    "sent_time_window_word_counts": (streams.sent_time_window_word_counts, streams_sql.SENT_WINDOW_WORD_COUNTS_SQL, False),
    "running_word_counts": (streams.running_word_counts, streams_sql.NORMALIZED_RUNNING_COUNTS_SQL, False),
    "running_count_snapshots": (streams.running_count_snapshots, streams_sql.NORMALIZED_RUNNING_COUNTS_SQL, False),
    "topic_batch_word_counts": (streams.topic_batch_word_counts, streams_sql.TOPIC_BATCH_WORD_COUNTS_SQL, False),
    "topic_batch_token_totals": (streams.topic_batch_token_totals, streams_sql.TOPIC_BATCH_TOKEN_TOTALS_SQL, False),
    "publish_messages": (streams.publish_messages, streams_sql.PUBLISHED_MESSAGES_SQL, False),
    "replay_messages": (streams.replay_messages, streams_sql.REPLAYED_MESSAGES_SQL, False),
    "topic_running_word_counts": (streams.topic_running_word_counts, streams_sql.TOPIC_RUNNING_WORD_COUNTS_SQL, False),
    "topic_window_word_counts": (streams.topic_window_word_counts, streams_sql.TOPIC_WINDOW_WORD_COUNTS_SQL, False),
    "dedupe_topic_retries": (messages.dedupe_topic_retries, messages_sql.MESSAGES_WITHOUT_RETRIES_SQL, False),
    "component_error_rates": (streams.component_error_rates, streams_sql.COMPONENT_ERROR_RATES_SQL, False),
    "word_count_space": (text.word_count_space, text_sql.SPACE_WORD_COUNTS_SQL, False),
    "top_words_whitespace": (text.top_words_whitespace, text_sql.TOP_WHITESPACE_WORDS_SQL, True),
    "word_count_word": (text.word_count_word, text_sql.ASCII_WORD_COUNTS_SQL, False),
    "word_count_whitespace": (text.word_count_whitespace, text_sql.WHITESPACE_WORD_COUNTS_SQL, False),
    "word_count_whitespace_char": (text.word_count_whitespace_char, text_sql.WHITESPACE_CHAR_WORD_COUNTS_SQL, False),
    "word_count_normalized": (text.word_count_normalized, text_sql.NORMALIZED_WORD_COUNTS_SQL, False),
    "top_words_word": (text.top_words_word, text_sql.TOP_ASCII_WORDS_SQL, True),
    "text_token_totals": (text.text_token_totals, text_sql.TOKENS_PER_TOKENIZER_SQL, False),
    "word_count_per_file": (text.word_count_per_file, text_sql.ASCII_WORD_COUNTS_PER_FILE_SQL, False),
    "document_key_terms": (text.document_key_terms, text_sql.DOCUMENT_KEY_TERMS_SQL, False),
    "render_word_counts": (text.render_word_counts, text_sql.RENDERED_WORD_COUNTS_SQL, False),
    "tokens_space": (text.tokens_space, text_sql.SPACE_TOKEN_ROWS_SQL, False),
    "tokens_whitespace": (text.tokens_whitespace, text_sql.WHITESPACE_TOKEN_ROWS_SQL, False),
    "tokens_whitespace_char": (text.tokens_whitespace_char, text_sql.WHITESPACE_CHAR_TOKEN_ROWS_SQL, False),
    "tokens_word": (text.tokens_word, text_sql.WORD_TOKEN_ROWS_SQL, False),
    "tokens_normalized": (text.tokens_normalized, text_sql.NORMALIZED_TOKEN_ROWS_SQL, False),
    "error_last_warnings": (messages.error_last_warnings, messages_sql.LAST_WARNINGS_SQL, False),
    "component_latency": (messages.component_latency, messages_sql.COMPONENT_LATENCY_SQL, False),
    "error_followups": (streams.error_followups, messages_sql.ERROR_FOLLOWUPS_SQL, False),
    "job_runs": (streams.job_runs, streams_sql.JOB_RUNS_SQL, False),
    "search_reach_cube": (searchlog.search_reach_cube, searchlog_sql.SEARCH_REACH_CUBE_SQL, False),
    "page_clustering": (graph.page_clustering, graph_sql.PAGE_CLUSTERING_SQL, False),
    "time_count_audit": (timelog.time_count_audit, timelog_sql.TIME_COUNT_AUDIT_SQL, False),
    "time_counts": (timelog.time_counts, timelog_sql.TIME_LABEL_COUNTS_SQL, False),
    "time_report": (timelog.time_report, timelog_sql.TIME_LABEL_COUNTS_SQL, False),
    "busiest_times": (timelog.busiest_times, timelog_sql.BUSIEST_TIME_LABELS_SQL, True),
    "search_sessions": (timelog.search_sessions, timelog_sql.SEARCH_SESSIONS_SQL, False),
    "upsert_time_counts": (timelog.upsert_time_counts, timelog_sql.COUNT_TIME_AFTER_UPSERT_SQL, False),
    "hourly_search_volume": (timelog.hourly_search_volume, timelog_sql.HOURLY_SEARCH_VOLUME_SQL, False),
    "hot_keywords_from_counts": (countfiles.hot_keywords_from_counts, cf_sql.STRICT_TOP_COUNTS_SQL, True),
    "count_file_rejects": (countfiles.count_file_rejects, cf_sql.COUNT_FILE_REJECTS_SQL, False),
    "load_hot_keywords": (countfiles.load_hot_keywords, cf_sql.LENIENT_HOT_KEYWORD_ROWS_SQL, False),
    "load_time_counts": (countfiles.load_time_counts, cf_sql.LENIENT_TIME_COUNT_ROWS_SQL, False),
}


def check(spark, tables, name):
    job, sql, ordered = CASES[name]
    got = job(spark, tables)
    cols, expected = duckdb_rows(tables, sql)
    assert got.columns == cols
    diff = compare([tuple(r) for r in got.collect()], expected, ordered=ordered)
    assert diff is None, diff


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(n for n in CASES if CASES[n][0].__module__ != streams.__name__))
def test_matches_expected_sql_on_dirty_tables(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no dirty copy of the tables here")
    check(spark, tables, name)
