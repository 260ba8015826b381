"""DuckDB SQL stating what the timed-log jobs return."""

TIME_LABELS = """
labels AS (
  SELECT regexp_extract(line, '^[ \\t\\n\\r\\f]*([^ \\t\\n\\r\\f]*)', 1) AS time
  FROM time_log WHERE line <> ''),
counts AS (SELECT time, count(*) AS total FROM labels WHERE time <> '' GROUP BY time)
"""

TIME_LABEL_COUNTS_SQL = "WITH " + TIME_LABELS + "SELECT time, total FROM counts"

BUSIEST_TIME_LABELS_SQL = "WITH " + TIME_LABELS + "SELECT time, total FROM counts ORDER BY total DESC, time DESC LIMIT 10"

COUNT_TIME_AFTER_UPSERT_SQL = "WITH " + TIME_LABELS + """
SELECT time, total FROM count_time WHERE time IS NULL OR time NOT IN (SELECT time FROM counts)
UNION ALL
SELECT time, CAST(total AS INTEGER) FROM counts
"""

# Clock labels: hour with or without its leading zero, minutes, seconds, optional fraction.
_CLOCK = "'^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?$'"

HOURLY_SEARCH_VOLUME_SQL = f"""
WITH labels AS (
  SELECT regexp_extract(line, '^[ \\t\\n\\r\\f]*([^ \\t\\n\\r\\f]*)', 1) AS time
  FROM time_log WHERE line <> ''),
clock AS (
  SELECT time, CAST(regexp_extract(time, {_CLOCK}, 1) AS INTEGER) AS hour
  FROM labels WHERE regexp_matches(time, {_CLOCK}))
SELECT hour, count(*) AS searches, count(DISTINCT time) AS labels FROM clock GROUP BY hour
"""

SEARCH_SESSIONS_SQL = """
WITH fields AS (
  SELECT regexp_extract(line, '^[ \\t\\n\\r\\f]*([^ \\t\\n\\r\\f]*)', 1) AS time,
         regexp_extract(line, '^[ \\t\\n\\r\\f]*[^ \\t\\n\\r\\f]*[ \\t\\n\\r\\f]*([^ \\t\\n\\r\\f]*)', 1) AS actor,
         regexp_extract(file_name, '(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS day
  FROM time_log),
searches AS (
  SELECT actor, TRY_CAST(day AS DATE) + CAST(CASE WHEN time[2] = ':' THEN '0' || time ELSE time END AS TIME) AS searched
  FROM fields WHERE actor <> '' AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{1,6})?')),
marked AS (
  SELECT actor, searched, CASE WHEN searched <= lag(searched) OVER (PARTITION BY actor ORDER BY searched) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM searches WHERE searched IS NOT NULL),
numbered AS (SELECT actor, searched, sum(opens) OVER (PARTITION BY actor ORDER BY searched) AS session FROM marked)
SELECT actor, min(searched) AS session_start, max(searched) AS session_end, count(*) AS searches FROM numbered GROUP BY actor, session
"""

TIME_COUNT_AUDIT_SQL = "WITH " + TIME_LABELS + """,
loaded AS (SELECT time, count(*) AS n, coalesce(sum(total), 0) AS total FROM count_time GROUP BY time)
SELECT coalesce(c.time, t.time) AS time, coalesce(c.total, 0) AS log_total, coalesce(t.n, 0) AS table_rows, CAST(coalesce(t.total, 0) AS BIGINT) AS table_total,
  CASE WHEN t.n IS NULL THEN 'missing' WHEN c.total IS NULL THEN 'unknown' WHEN t.n > 1 THEN 'repeated' WHEN t.total <> c.total THEN 'wrong' ELSE 'ok' END AS status
FROM counts c FULL JOIN loaded t ON c.time = t.time
"""
