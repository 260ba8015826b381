"""The five tokenizers, as array-valued column expressions.

Each returns ``array<string>`` so callers can ``explode``/``posexplode`` it,
count it with ``size`` or combine several in one pass. A null line gives null,
which explodes to no rows.

White space (WS) is space, tab, LF, VT, FF and CR.

* ``space``: split at every single space. An empty line gives one empty token;
  trailing empty tokens are dropped, leading and inner ones kept.
* ``whitespace``: as ``space`` but split at runs of WS.
* ``whitespace_char``: as ``space`` but split at each single WS character.
* ``word``: lower-case, then maximal runs of ASCII letters, digits and ``_``.
* ``normalized``: split at runs of WS, trim U+0000..U+0020, drop pieces that
  are empty or only Unicode white space, lower-case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.strings import trim_control

WS = r"[ \t\n\x0B\f\r]"
# Trailing runs, anchored at the start of the run so the engine never rescans it.
TRAILING_WS = r"(?<![ \t\n\x0B\f\r])[ \t\n\x0B\f\r]+\z"
ASCII_WORD = r"[A-Za-z0-9_]+"
# Java's Character.isWhitespace: U+3000 is white space, NBSP is not.
NOT_JAVA_WHITESPACE = r"\P{javaWhitespace}"

def _empty() -> Column:
    return F.array().cast("array<string>")


def _split_dropping_trailing(line: Column, stripped: Column, separator: str) -> Column:
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", _empty())
        .otherwise(F.split(stripped, separator))
    )


def tokens_space(line: Column) -> Column:
    return _split_dropping_trailing(line, F.rtrim(line), " ")


def tokens_whitespace(line: Column) -> Column:
    return _split_dropping_trailing(line, F.regexp_replace(line, TRAILING_WS, ""), WS + "+")


def tokens_whitespace_char(line: Column) -> Column:
    return _split_dropping_trailing(line, F.regexp_replace(line, TRAILING_WS, ""), WS)


def tokens_word(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(ASCII_WORD), 0)


def tokens_normalized(line: Column) -> Column:
    pieces = F.transform(F.split(line, WS + "+"), trim_control)
    kept = F.filter(pieces, lambda p: p.rlike(NOT_JAVA_WHITESPACE))
    return F.transform(kept, F.lower)


TOKENIZERS = {
    "space": tokens_space,
    "whitespace": tokens_whitespace,
    "whitespace_char": tokens_whitespace_char,
    "word": tokens_word,
    "normalized": tokens_normalized,
}


def tokenizer(name: str):
    """Look up a tokenizer by name."""
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; choose one of {sorted(TOKENIZERS)}") from None
