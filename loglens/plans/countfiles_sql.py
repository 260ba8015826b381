"""DuckDB SQL stating what the count-file jobs return."""

# Valid 32-bit integer text: optional sign, ASCII digits, within range.
_VALID = "(regexp_matches({x}, '^[+-]?[0-9]+$') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

STRICT_TOP_COUNTS_SQL = """
WITH used AS (
  SELECT substring(line, 1, strpos(line, chr(9)) - 1) AS keyword,
         substring(line, strpos(line, chr(9)) + 1) AS count_text
  FROM count_lines
  WHERE starts_with(file_name, 'keywords/') AND """ + _TRIM.format(x="line") + """ <> '' AND strpos(line, chr(9)) > 0),
per_total AS (
  SELECT CAST(count_text AS BIGINT) AS total, max(keyword) AS keyword FROM used
  GROUP BY 1 ORDER BY 1 DESC LIMIT 100)
SELECT total, keyword FROM per_total ORDER BY total
"""

COUNT_FILE_REJECTS_SQL = """
SELECT file_name, byte_offset, line FROM count_lines
WHERE ((starts_with(file_name, 'keywords/') OR starts_with(file_name, 'keywords_edited/'))
       AND """ + _TRIM.format(x="line") + """ <> '' AND strpos(line, chr(9)) > 0
       AND NOT """ + _VALID.format(x="substring(line, strpos(line, chr(9)) + 1)") + """)
   OR ((starts_with(file_name, 'hot/') OR starts_with(file_name, 'times/'))
       AND NOT regexp_matches(line, '\\t[^\\t]'))
"""

_F1 = _TRIM.format(x="split_part(line, chr(9), 1)")
_F2 = _TRIM.format(x="split_part(line, chr(9), 2)")

LENIENT_HOT_KEYWORD_ROWS_SQL = (
    "SELECT " + _F2 + " AS word, CASE WHEN " + _VALID.format(x=_F1) + " THEN CAST(" + _F1 + " AS INTEGER) ELSE 0 END AS total"
    " FROM count_lines WHERE starts_with(file_name, 'hot/') AND regexp_matches(line, '\\t[^\\t]')"
)

LENIENT_TIME_COUNT_ROWS_SQL = (
    "SELECT " + _F1 + " AS time, CASE WHEN " + _VALID.format(x=_F2) + " THEN CAST(" + _F2 + " AS INTEGER) ELSE 0 END AS total"
    " FROM count_lines WHERE starts_with(file_name, 'times/') AND regexp_matches(line, '\\t[^\\t]')"
)
