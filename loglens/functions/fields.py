"""Leading-field extraction for log lines.

Fields are maximal runs of characters other than space, tab, LF, CR and form
feed. Vertical tab, NBSP and U+3000 are *not* separators. Only the first two
fields are ever needed, so one anchored regular expression pulls them out
without splitting the (possibly multi-kilobyte) rest of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[ \t\n\r\f]"
LEADING_TWO_FIELDS = r"^[ \t\n\r\f]*([^ \t\n\r\f]*)[ \t\n\r\f]*([^ \t\n\r\f]*)"
LEADING_FIELD = r"^[ \t\n\r\f]*([^ \t\n\r\f]*)"


def first_field(line: Column) -> Column:
    """Field 1 of the line, or '' when the line has no field."""
    return F.regexp_extract(line, LEADING_FIELD, 1)


def second_field(line: Column) -> Column:
    """Field 2 of the line, or '' when the line has fewer than two fields."""
    return F.regexp_extract(line, LEADING_TWO_FIELDS, 2)


def unwrap(field: Column) -> Column:
    """Drop the first and last character, whatever they are: ``[new`` -> ``ne``."""
    return field.substr(F.lit(2), F.length(field) - F.lit(2))


def leading_fields(line: Column, *, two: bool = True) -> Column:
    """A generator yielding one row with ``_f1`` (and ``_f2``) for the line.

    Use it as ``df.select("*", leading_fields(line))``. Running the parse in a
    generator evaluates each regular expression once per line: the optimizer
    cannot copy generated columns into the filters and projections above, as it
    does with ordinary aliases (which would re-run the regex in each of them).
    """
    cols = [first_field(line).alias("_f1")]
    if two:
        cols.append(second_field(line).alias("_f2"))
    return F.inline(F.array(F.struct(*cols)))


def position_columns(df) -> list[Column]:
    """``file_name, byte_offset`` of each line, null where the input does not carry them
    (e.g. lines read straight from text files have a file name but no offset)."""
    wanted = (("file_name", "string"), ("byte_offset", "bigint"))
    return [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in wanted]


def last_field(line: Column) -> Column:
    """The last field of the line, or '' when it has none. Only starts of fields are tried, so long lines take no longer."""
    return F.regexp_extract(line, r"(?<![^ \t\n\r\f])([^ \t\n\r\f]++)[ \t\n\r\f]*+\z", 1)


def third_field(line: Column) -> Column:
    """Field 3 of the line, or '' when the line has fewer than three fields."""
    return F.regexp_extract(line, LEADING_TWO_FIELDS + r"[ \t\n\r\f]*([^ \t\n\r\f]*)", 3)
