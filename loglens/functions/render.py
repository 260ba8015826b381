"""Display forms of count rows: ``(word,total)``, ``word : total`` and ``(total,word)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tuple_line(first: Column, second: Column) -> Column:
    return F.concat(F.lit("("), first.cast("string"), F.lit(","), second.cast("string"), F.lit(")"))


def colon_line(word: Column, total: Column) -> Column:
    return F.concat(word, F.lit(" : "), total.cast("string"))


def tab_line(*cols: Column) -> Column:
    return F.concat_ws("\t", *[c.cast("string") for c in cols])


STYLES = {"tuple": tuple_line, "colon": colon_line}
