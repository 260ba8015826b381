"""DuckDB SQL stating what the text jobs return."""

_WS = "[ \\t\\n\\x0B\\f\\r]"


def _split_rule(sep: str, trailing: str) -> str:
    stripped = f"regexp_replace(line, '{trailing}$', '')"
    return (
        f"CASE WHEN line = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{sep}') END"
    )


# Token arrays of each tokenizer, as DuckDB expressions over `line`.
SPACE_TOKENS = _split_rule(" ", " +")
WHITESPACE_TOKENS = _split_rule(_WS + "+", _WS + "+")
WHITESPACE_CHAR_TOKENS = _split_rule(_WS, _WS + "+")


def full_lower(x: str) -> str:
    """Lower-case with the full Unicode mapping the jobs use: U+0130 becomes i + U+0307 and a
    word-final capital sigma becomes the final form (DuckDB's lower maps both one-to-one)."""
    lowered = f"lower(replace({x}, chr(304), 'i' || chr(775)))"
    return f"regexp_replace({lowered}, '(\\pL)σ(\\PL|$)', '\\1ς\\2', 'g')"


WORD_TOKENS = "regexp_extract_all(" + full_lower("line") + ", '[A-Za-z0-9_]+')"
# Java white space: ASCII controls 9-13 and 28-31 plus Unicode space separators other than no-break ones.
_NOT_JAVA_WS = (
    "[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]"
)
NORMALIZED_TOKENS = (
    "list_transform(list_filter(list_transform(regexp_split_to_array(line, '" + _WS + "+'), "
    "lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), "
    "lambda x: regexp_matches(x, '" + _NOT_JAVA_WS + "')), lambda x: " + full_lower("x") + ")"
)

TOKENS = {
    "space": SPACE_TOKENS,
    "whitespace": WHITESPACE_TOKENS,
    "whitespace_char": WHITESPACE_CHAR_TOKENS,
    "word": WORD_TOKENS,
    "normalized": NORMALIZED_TOKENS,
}


def _token_rows(kind: str) -> str:
    return (
        "SELECT file_name, line_no, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS token FROM "
        f"(SELECT file_name, line_no, {TOKENS[kind]} AS toks FROM text_lines) t, "
        "range(1, len(toks) + 1) r(pos)"
    )


def _word_counts(kind: str) -> str:
    return f"SELECT word, count(*) AS total FROM (SELECT unnest({TOKENS[kind]}) AS word FROM text_lines) GROUP BY word"


def _top_words(kind: str) -> str:
    return f"SELECT total, word FROM ({_word_counts(kind)}) ORDER BY total DESC, word DESC LIMIT 10"


SPACE_TOKEN_ROWS_SQL = _token_rows("space")
WHITESPACE_TOKEN_ROWS_SQL = _token_rows("whitespace")
WHITESPACE_CHAR_TOKEN_ROWS_SQL = _token_rows("whitespace_char")
WORD_TOKEN_ROWS_SQL = _token_rows("word")
NORMALIZED_TOKEN_ROWS_SQL = _token_rows("normalized")

SPACE_WORD_COUNTS_SQL = _word_counts("space")
WHITESPACE_WORD_COUNTS_SQL = _word_counts("whitespace")
WHITESPACE_CHAR_WORD_COUNTS_SQL = _word_counts("whitespace_char")
ASCII_WORD_COUNTS_SQL = _word_counts("word")
NORMALIZED_WORD_COUNTS_SQL = _word_counts("normalized")

TOP_WHITESPACE_WORDS_SQL = _top_words("whitespace")
TOP_ASCII_WORDS_SQL = _top_words("word")

TOKENS_PER_TOKENIZER_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS tokenizer, CAST(sum(total) AS BIGINT) AS tokens, count(*) AS words FROM ({_word_counts(k)})"
    for k in TOKENS
)

ASCII_WORD_COUNTS_PER_FILE_SQL = (
    f"SELECT file_name, word, count(*) AS total FROM (SELECT file_name, unnest({WORD_TOKENS}) AS word FROM text_lines) "
    "GROUP BY file_name, word"
)

RENDERED_WORD_COUNTS_SQL = (
    "SELECT word, '(' || word || ',' || total || ')' AS tuple_line, word || ' : ' || total AS colon_line "
    f"FROM ({ASCII_WORD_COUNTS_SQL})"
)

DOCUMENT_KEY_TERMS_SQL = f"""
WITH counts AS ({ASCII_WORD_COUNTS_PER_FILE_SQL}),
spread AS (SELECT word, count(*) AS documents FROM counts GROUP BY word),
scored AS (
  SELECT file_name, word, total * ln((SELECT count(DISTINCT file_name) FROM text_lines) / documents) AS score
  FROM counts JOIN spread USING (word))
SELECT file_name, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY CASE WHEN score > 0 THEN round(ln(score), 10) END DESC NULLS LAST, word) AS rn
  FROM scored)
WHERE rn <= 10
"""
