"""DuckDB SQL stating what the search-log jobs return (tables as views by name)."""

# Field 1 and field 2 of each line; separators are space, tab, LF, CR and form feed.
SEARCH_FIELDS = """
parsed AS (
  SELECT file_name, byte_offset, line,
         regexp_extract(line, '^[ \\t\\n\\r\\f]*([^ \\t\\n\\r\\f]*)', 1) AS f1,
         regexp_extract(line, '^[ \\t\\n\\r\\f]*[^ \\t\\n\\r\\f]*[ \\t\\n\\r\\f]*([^ \\t\\n\\r\\f]*)', 1) AS f2
  FROM search_log),
good AS (
  SELECT file_name, byte_offset, f1 AS actor, substring(f2, 2, length(f2) - 2) AS keyword
  FROM parsed WHERE line <> '' AND f1 <> '' AND f2 <> '' AND length(f2) >= 3),
pairs AS (SELECT DISTINCT actor, keyword FROM good),
counts AS (SELECT keyword, count(*) AS total FROM pairs GROUP BY keyword)
"""

DISTINCT_SEARCHES_SQL = "WITH " + SEARCH_FIELDS + "SELECT actor, keyword FROM pairs"

SEARCH_LOG_REJECTS_SQL = "WITH " + SEARCH_FIELDS + """
SELECT file_name, byte_offset, line,
       CASE WHEN f1 = '' THEN 'no_fields' WHEN f2 = '' THEN 'missing_keyword' ELSE 'short_keyword' END AS reason
FROM parsed WHERE line <> '' AND (f1 = '' OR f2 = '' OR length(f2) < 3)
"""

KEYWORD_DISTINCT_ACTORS_SQL = "WITH " + SEARCH_FIELDS + "SELECT keyword, total FROM counts"

KEYWORD_SEARCHES_SQL = "WITH " + SEARCH_FIELDS + "SELECT keyword, count(*) AS searches FROM good GROUP BY keyword"

ACTOR_DISTINCT_KEYWORDS_SQL = "WITH " + SEARCH_FIELDS + "SELECT actor, count(*) AS keywords FROM pairs GROUP BY actor"

# Length in UTF-16 units: characters beyond U+FFFF count twice.
AVERAGE_KEYWORD_LENGTH_SQL = "WITH " + SEARCH_FIELDS + """
SELECT '20160731' AS label,
       avg(length(keyword) + length(regexp_replace(keyword, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) AS avg_length
FROM pairs HAVING count(*) > 0
"""

HOT_KEYWORDS_ONE_PER_TOTAL_SQL = "WITH " + SEARCH_FIELDS + """,
per_total AS (SELECT total, max(keyword) AS keyword FROM counts GROUP BY total ORDER BY total DESC LIMIT 100)
SELECT total, keyword FROM per_total ORDER BY total
"""

HOT_KEYWORDS_KEEP_TIES_SQL = "WITH " + SEARCH_FIELDS + """
SELECT keyword, total FROM counts ORDER BY total DESC, keyword DESC LIMIT 100
"""

KEY_WORD_AFTER_UPSERT_SQL = "WITH " + SEARCH_FIELDS + """,
hot AS (SELECT total, max(keyword) AS keyword FROM counts GROUP BY total ORDER BY total DESC LIMIT 100)
SELECT word, total FROM key_word WHERE word IS NULL OR word NOT IN (SELECT keyword FROM hot)
UNION ALL
SELECT keyword AS word, CAST(total AS INTEGER) AS total FROM hot
"""

INGESTED_SEARCHES_SQL = "WITH " + SEARCH_FIELDS + "SELECT file_name, byte_offset, actor, keyword FROM good"

DAILY_HOT_KEYWORDS_SQL = "WITH " + SEARCH_FIELDS + """,
daily AS (
  SELECT day, keyword, count(*) AS total FROM (
    SELECT DISTINCT regexp_extract(file_name, '(?:^|/)dt=([^/]+)/', 1) AS day, actor, keyword FROM good)
  GROUP BY day, keyword)
SELECT day, keyword, total FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total DESC, keyword DESC) AS rn FROM daily)
WHERE rn <= 10
"""

HEAVY_ACTORS_SQL = "WITH " + SEARCH_FIELDS + """,
per_actor AS (SELECT actor, count(*) AS n FROM good GROUP BY actor)
SELECT actor, n / (SELECT count(*) FROM good) AS share FROM per_actor
WHERE n * 100 >= (SELECT count(*) FROM good)
"""

RELATED_KEYWORDS_SQL = "WITH " + SEARCH_FIELDS + """,
everyone AS (SELECT count(DISTINCT actor) AS n FROM pairs),
shared AS (
  SELECT a.keyword AS keyword, b.keyword AS related, count(*) AS actors
  FROM pairs a JOIN pairs b ON a.actor = b.actor AND a.keyword <> b.keyword GROUP BY 1, 2)
SELECT shared.keyword, related, actors, actors / k.total AS confidence, (actors / k.total) / (r.total / n) AS lift
FROM shared JOIN counts k ON k.keyword = shared.keyword JOIN counts r ON r.keyword = related, everyone
WHERE actors * 1000 >= n
"""

_CUBE_LOG = SEARCH_FIELDS.replace("FROM search_log", "FROM daily_log")

SEARCH_REACH_CUBE_SQL = "WITH " + _CUBE_LOG + """,
sited AS (
  SELECT actor, keyword, TRY_CAST(nullif(regexp_extract(g.file_name, '(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '') AS DATE) AS day,
    regexp_extract(regexp_extract(p.line, '(?:^|[ \\t\\n\\r\\f])([^ \\t\\n\\r\\f]+)[ \\t\\n\\r\\f]*$', 1), '^https?://([^/?#:]+)', 1) AS site
  FROM good g JOIN (SELECT DISTINCT file_name, byte_offset, line FROM daily_log) p USING (file_name, byte_offset))
SELECT day, site, keyword, count(*) AS searches, count(DISTINCT actor) AS actors
FROM sited WHERE day IS NOT NULL AND site <> '' GROUP BY CUBE (day, site, keyword)
"""
