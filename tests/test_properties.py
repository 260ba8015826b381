"""Properties: tokenizers against plain-Python versions of their rules, and partition independence."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.tokens import TOKENIZERS
from loglens.operators import searchlog as S

WS = " \t\n\x0b\x0c\r"
# Java's Character.isWhitespace for the characters generated below (NBSP is not white space, U+3000 is).
JAVA_WS = set(WS) | {"\x1c", "\x1d", "\x1e", "\x1f", "　", " "}
ALPHABET = list("aZz09_.,-") + list(WS) + ["\x00", "\x01", "\x1f", "\xa0", "　", " ", "ü", "ß", "茶", "😀", "İ"]


def split_rule(line, sep_regex):
    if line == "":
        return [""]
    stripped = re.sub(f"[{re.escape(WS)}]+$", "", line) if sep_regex != " " else line.rstrip(" ")
    if stripped == "":
        return []
    return stripped.split(" ") if sep_regex == " " else re.split(sep_regex, stripped)


def expected(kind, line):
    if kind == "space":
        return split_rule(line, " ")
    if kind == "whitespace":
        return split_rule(line, f"[{re.escape(WS)}]+")
    if kind == "whitespace_char":
        return split_rule(line, f"[{re.escape(WS)}]")
    if kind == "word":
        return re.findall(r"[A-Za-z0-9_]+", line.lower())
    pieces = [p.strip("".join(chr(c) for c in range(0x21))) for p in re.split(f"[{re.escape(WS)}]+", line)]
    return [p.lower() for p in pieces if any(ch not in JAVA_WS for ch in p)]


lines_strategy = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy)
def test_tokenizers_match_their_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    cols = [TOKENIZERS[k](F.col("line")).alias(k) for k in TOKENIZERS]
    for row in df.select("i", "line", *cols).collect():
        for kind in TOKENIZERS:
            assert row[kind] == expected(kind, row["line"]), (kind, repr(row["line"]))


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    from loglens.sources.tables import read_table

    log = read_table(spark, sf001, "search_log")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(tuple(r) for r in S.keyword_counts(S.good_searches(log.repartition(int(parts)))).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    # De-duplication is idempotent and the per-keyword totals add up to the pairs.
    pairs = S.distinct_searches(S.good_searches(log))
    assert pairs.count() == S.distinct_searches(pairs).count() == sum(total for _, total in results[0])


LOG_ALPHABET = list("ab[]()x") + [" ", "\t", "\n", "\r", "\x0c", "\x0b", "\xa0", "　", "茶", "😀"]


def parse_rule(line):
    """(status, actor, keyword) by the log rule: fields are runs of non-[ \\t\\n\\r\\f] characters."""
    if line == "":
        return ("empty", None, None)
    fields = [f for f in re.split(r"[ \t\n\r\x0c]+", line) if f]
    if not fields:
        return ("no_fields", None, None)
    if len(fields) == 1:
        return ("missing_keyword", None, None)
    if len(fields[1]) < 3:
        return ("short_keyword", None, None)
    return ("good", fields[0], fields[1][1:-1])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=LOG_ALPHABET, max_size=14), min_size=1, max_size=40))
def test_search_log_parse_matches_the_rule(spark, lines):
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, byte_offset bigint, line string")
    for row in S.parse_search_log(df).collect():
        status, actor, keyword = parse_rule(row["line"])
        assert row["status"] == status, repr(row["line"])
        if status == "good":
            assert (row["actor"], row["keyword"]) == (actor, keyword), repr(row["line"])


COUNT_ALPHABET = list("k9+-0 .") + ["\t", "\x0b", "\x01"]
CONTROL = "".join(chr(c) for c in range(0x21))


def java_int(text):
    if re.fullmatch(r"[+-]?[0-9]+", text) is None:
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def lenient_rule(line, count_first):
    fields = line.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return None
    f1, f2 = fields[0].strip(CONTROL), fields[1].strip(CONTROL)
    count, key = (f1, f2) if count_first else (f2, f1)
    return (key, java_int(count) or 0)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=COUNT_ALPHABET, max_size=10), min_size=1, max_size=40))
def test_count_parsers_match_their_rules(spark, lines):
    from loglens.operators import countfiles as C

    df = spark.createDataFrame([("hot/x", i, s) for i, s in enumerate(lines)], "file_name string, byte_offset bigint, line string")
    for count_first in (True, False):
        got = [tuple(r) for r in C.parse_counts_lenient(df.orderBy("byte_offset"), count_first, "key").collect()]
        want = [t for t in (lenient_rule(s, count_first) for s in lines) if t is not None]
        assert got == want
    bad = {r["line"] for r in C.strict_rejects(df).collect()}
    want_bad = {s for s in lines if s.strip(CONTROL) and "\t" in s and java_int(s.split("\t", 1)[1]) is None}
    assert bad == want_bad


def clock_hour(label):
    m = re.fullmatch(r"(\d{1,2}):(\d{2}):(\d{2})(\.\d+)?", label)
    if not m or not m.group(1).isascii() or not m.group(2).isascii() or not m.group(3).isascii():
        return None
    h, mi, se = int(m.group(1)), int(m.group(2)), int(m.group(3))
    return h if h < 24 and mi < 60 and se < 60 else None


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(labels=st.lists(st.text(alphabet=list("0123456789:.x"), min_size=1, max_size=12), min_size=1, max_size=40))
def test_hourly_volume_matches_clock_rule(spark, labels):
    from collections import Counter

    from loglens.operators import timelog as T

    df = spark.createDataFrame([("t", i, f"{s} actor") for i, s in enumerate(labels)], "file_name string, byte_offset bigint, line string")
    got = {r["hour"]: r["searches"] for r in T.hourly_volume(T.good_time_lines(df)).collect()}
    want = Counter(h for h in map(clock_hour, labels) if h is not None)
    assert got == dict(want)
