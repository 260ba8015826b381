"""Comparing job results with SQL stating the expected result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = (
    "search_log", "time_log", "count_lines", "text_lines", "link_graph", "daily_log",
    "topic_messages", "socket_lines", "key_word", "count_time",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view under its name (UTC)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir.rstrip('/')}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        # Significant digits, so sums taken in another order still compare equal.
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def compare(spark_rows, sql_rows, ordered: bool = False, digits: int = 9) -> str | None:
    """None when equal as multisets (or lists when ``ordered``), else a short difference report."""
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    if ordered:
        return None if a == b else f"order/content differs: first rows {a[:3]} vs {b[:3]}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a, only_b = list((ca - cb).elements()), list((cb - ca).elements())
    return f"{len(a)} vs {len(b)} rows; only in result {only_a[:3]}; only in SQL {only_b[:3]}"
