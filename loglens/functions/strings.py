"""String helpers: trimming, UTF-16 length and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM String.trim() removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# An optional sign followed by ASCII digits and nothing else.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def trim_control(col: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends (``F.trim`` alone removes spaces only)."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def strict_int(col: Column) -> Column:
    """Parse a 32-bit signed integer written as ``[+-]digits``; null when invalid.

    Spark's cast is laxer than that (it trims white space), so the digits check
    guards it; ``try_cast`` turns out-of-range values into null.
    """
    return F.when(col.rlike(SIGNED_DIGITS), col.try_cast("int"))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return F.octet_length(F.encode(col, "UTF-16BE")) / F.lit(2)
