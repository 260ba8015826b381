"""DuckDB SQL stating what the message jobs return."""

MESSAGES_WITHOUT_RETRIES_SQL = """
SELECT m.topic, m.partition, m."offset", m.key, m.value FROM topic_messages m
WHERE NOT EXISTS (
  SELECT 1 FROM topic_messages p
  WHERE p.topic = m.topic AND p.partition = m.partition AND p."offset" = m."offset" - 1
    AND p.key IS NOT DISTINCT FROM m.key AND p.value IS NOT DISTINCT FROM m.value)
"""

_READABLE = """
parsed AS (
  SELECT *, regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ([A-Z]+) ([A-Za-z0-9]+): ', ['level', 'component']) AS head
  FROM topic_messages),
readable AS (SELECT * EXCLUDE head, head.level AS level, head.component AS component FROM parsed WHERE head.component <> '')
"""

LAST_WARNINGS_SQL = "WITH " + _READABLE + """
SELECT topic, "partition", "offset", component, w.topic AS warning_topic, w."partition" AS warning_partition, w."offset" AS warning_offset, w.ts AS warning_at
FROM (
  SELECT *, last_value(CASE WHEN level = 'WARN' THEN {'ts': ts, 'topic': topic, 'partition': "partition", 'offset': "offset"} END IGNORE NULLS)
    OVER (PARTITION BY component ORDER BY ts, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS w
  FROM readable)
WHERE level = 'ERROR'
"""

COMPONENT_LATENCY_SQL = "WITH " + _READABLE + """,
timed AS (SELECT component, CAST(nullif(regexp_extract(value, ' ([0-9]{1,18}) ms([^A-Za-z0-9]|$)', 1), '') AS BIGINT) AS took FROM readable),
placed AS (
  SELECT component, took, row_number() OVER (PARTITION BY component ORDER BY took) AS place, count(*) OVER (PARTITION BY component) AS measured
  FROM timed WHERE took IS NOT NULL)
SELECT component, measured, min(took) FILTER (place * 100 >= measured * 50) AS p50, min(took) FILTER (place * 100 >= measured * 95) AS p95,
  min(took) FILTER (place * 100 >= measured * 99) AS p99
FROM placed GROUP BY component, measured
"""

ERROR_FOLLOWUPS_SQL = """
WITH errors AS (
  SELECT * FROM topic_messages
  WHERE topic = 'app-log' AND regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ERROR ')),
events AS (SELECT * FROM topic_messages WHERE topic = 'job-events')
SELECT "partition", "offset", key, f.p AS followup_partition, f.o AS followup_offset, f.ts AS followup_at
FROM (
  SELECT e."partition", e."offset", e.key,
    min({'ts': v.ts, 'p': v."partition", 'o': v."offset"}) AS f
  FROM errors e LEFT JOIN events v ON e.key = v.key AND v.ts BETWEEN e.ts AND e.ts + INTERVAL 15 MINUTES
  GROUP BY ALL)
"""
