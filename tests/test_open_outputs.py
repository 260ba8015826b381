"""Jobs whose output is not fixed row for row, checked against brute-force versions."""

from collections import Counter

from loglens.plans import streams, streams_sql
from loglens.testing import compare, duckdb_rows

# Tokens of lines that came after a line sent later than the end of their own window.
LATE_TOKENS_SQL = """
    WITH l AS (SELECT line, time_bucket(INTERVAL 5 SECOND, sent_at) AS window_start,
                      max(sent_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
               FROM socket_lines WHERE sent_at IS NOT NULL)
    SELECT window_start, unnest(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]')) AS word, 1000000 AS total
    FROM l WHERE latest >= window_start + INTERVAL 5 SECOND"""


def test_event_time_windows_drop_only_late_rows(spark, sf001):
    def totals(rows):
        return Counter({(start.replace(tzinfo=None).isoformat(), word): n for start, word, n in rows})

    got = totals(tuple(r) for r in streams.event_time_window_word_counts(spark, sf001).collect())
    everything = totals(duckdb_rows(sf001, streams_sql.SENT_WINDOW_WORD_COUNTS_SQL)[1])
    late = totals(duckdb_rows(sf001, LATE_TOKENS_SQL)[1])
    dropped = everything - got
    assert not got - everything and 0 < sum(dropped.values())
    assert not dropped - late


def test_topic_previews_hold_real_token_occurrences(spark, sf001):
    preview = [tuple(r) for r in streams.topic_batch_preview(spark, sf001).collect()]
    _, counts = duckdb_rows(sf001, streams_sql.TOPIC_BATCH_WORD_COUNTS_SQL)
    _, totals = duckdb_rows(sf001, streams_sql.TOPIC_BATCH_TOKEN_TOTALS_SQL)

    def key(ts):
        return ts.replace(tzinfo=None).isoformat()

    shown = Counter((key(b), w) for b, w in preview)
    available = Counter({(key(b), w): n for b, w, n in counts})
    assert not (shown - available), "a preview row is not a token occurrence of its batch"
    per_batch = Counter(key(b) for b, _ in preview)
    for batch_start, tokens in totals:
        assert per_batch.get(key(batch_start), 0) == min(10, tokens)
