"""DuckDB SQL stating the final results of the streaming jobs."""

from loglens.plans.searchlog_sql import SEARCH_FIELDS
from loglens.plans.text_sql import NORMALIZED_TOKENS, SPACE_TOKENS, WHITESPACE_CHAR_TOKENS


def _bucket(col: str, micros: int) -> str:
    # Interval start aligned to the epoch, as a UTC timestamp.
    return f"make_timestamp(CAST(floor(epoch_us({col}) / {micros}) AS BIGINT) * {micros})"


def _interval_counts(col: str, micros: int, tokens: str, text: str, table: str, start: str) -> str:
    tok = tokens.replace("line", text)
    return (
        f"SELECT {start}, word, count(*) AS total FROM "
        f"(SELECT {_bucket(col, micros)} AS {start}, unnest({tok}) AS word FROM {table} WHERE {col} IS NOT NULL) "
        f"GROUP BY {start}, word"
    )


SECOND_BATCH_WORD_COUNTS_SQL = _interval_counts("received_at", 1_000_000, SPACE_TOKENS, "line", "socket_lines", "batch_start")
SECOND_BATCH_TOP_WORDS_SQL = (
    "SELECT batch_start, word, total FROM (SELECT *, row_number() OVER (PARTITION BY batch_start "
    "ORDER BY total DESC, word DESC) AS rn FROM (" + SECOND_BATCH_WORD_COUNTS_SQL + ")) WHERE rn <= 10"
)
ARRIVAL_WINDOW_WORD_COUNTS_SQL = _interval_counts(
    "received_at", 5_000_000, WHITESPACE_CHAR_TOKENS, "line", "socket_lines", "window_start"
)
ARRIVAL_HOUR_WORD_COUNTS_SQL = _interval_counts(
    "received_at", 3_600_000_000, WHITESPACE_CHAR_TOKENS, "line", "socket_lines", "window_start"
)
SENT_WINDOW_WORD_COUNTS_SQL = _interval_counts("sent_at", 5_000_000, WHITESPACE_CHAR_TOKENS, "line", "socket_lines", "window_start")
NORMALIZED_RUNNING_COUNTS_SQL = (
    f"SELECT word, count(*) AS total FROM (SELECT unnest({NORMALIZED_TOKENS}) AS word FROM socket_lines) GROUP BY word"
)

_VALUE_SPACE_TOKENS = f"CASE WHEN value IS NULL THEN NULL ELSE {SPACE_TOKENS.replace('line', 'value')} END"
TOPIC_BATCH_WORD_COUNTS_SQL = (
    f"SELECT batch_start, word, count(*) AS total FROM (SELECT {_bucket('ts', 3_000_000)} AS batch_start, "
    f"unnest({_VALUE_SPACE_TOKENS}) AS word FROM topic_messages) GROUP BY batch_start, word"
)
TOPIC_BATCH_TOKEN_TOTALS_SQL = (
    f"SELECT {_bucket('ts', 3_000_000)} AS batch_start, CAST(sum(coalesce(len({_VALUE_SPACE_TOKENS}), 0)) AS BIGINT) AS tokens "
    "FROM topic_messages GROUP BY 1"
)
TOPIC_RUNNING_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS total FROM (SELECT unnest({_VALUE_SPACE_TOKENS}) AS word FROM topic_messages) GROUP BY word"
)
TOPIC_WINDOW_WORD_COUNTS_SQL = _interval_counts(
    "ts", 5_000_000, WHITESPACE_CHAR_TOKENS, "value", "topic_messages", "window_start"
)
REPLAYED_MESSAGES_SQL = 'SELECT topic, partition, "offset", key, value FROM topic_messages'
PUBLISHED_MESSAGES_SQL = "SELECT CAST(seq AS VARCHAR) AS key, line AS value FROM socket_lines"

STREAM_DISTINCT_SEARCHES_SQL = "WITH " + SEARCH_FIELDS + "SELECT actor, keyword FROM pairs"
STREAM_KEYWORD_COUNTS_SQL = "WITH " + SEARCH_FIELDS + "SELECT keyword, total FROM counts"
STREAM_HOT_KEYWORDS_SQL = "WITH " + SEARCH_FIELDS + "SELECT keyword, total FROM counts ORDER BY total DESC, keyword DESC LIMIT 100"

COMPONENT_ERROR_RATES_SQL = """
WITH parts AS (
  SELECT regexp_extract(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([A-Z]+) ([A-Za-z0-9]+): ', ['logged', 'level', 'component']) AS p
  FROM topic_messages),
readable AS (SELECT TRY_CAST(p.logged AS TIMESTAMP) AS logged, p.level AS level, p.component AS component FROM parts)
SELECT date_trunc('hour', logged) AS hour_start, component, count(*) AS messages, count(*) FILTER (level = 'ERROR') AS errors,
       count(*) FILTER (level = 'ERROR') / count(*) AS error_share
FROM readable WHERE logged IS NOT NULL GROUP BY 1, 2
"""

JOB_RUNS_SQL = """
WITH placed AS (
  SELECT key, ts, regexp_matches(coalesce(value, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ERROR ') AS failed,
    coalesce(ts > lag(ts) OVER w + INTERVAL 60 MINUTES, true) AS opens
  FROM topic_messages WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY ts)),
numbered AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY key ORDER BY ts) AS run FROM placed)
SELECT key, min(ts) AS run_start, max(ts) AS run_end, count(*) AS messages, count(*) FILTER (failed) AS errors FROM numbered GROUP BY key, run
"""
