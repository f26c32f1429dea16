"""Small column expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Characters that count as whitespace when trimming values: ASCII whitespace, the four separator controls and the
# Unicode space characters (the same set Python's str.strip removes).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace (built-in trim removes only spaces)."""
    return F.btrim(col, F.lit(WHITESPACE))


def utc(text: str | Column) -> Column:
    """A timestamp literal read as UTC, whatever the session zone: '2021-03-01 00:00:00'. Timestamp columns stay as they are."""
    if isinstance(text, Column):
        return text
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def minute_stamp(text: Column | str) -> Column:
    """Read 'yyMMdd_HHmm' text as a UTC timestamp (null when malformed)."""
    col = F.lit(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit("yyMMdd_HHmm"))


def first_code(*pairs: tuple[Column, int]) -> Column:
    """The code of the first condition that holds, as an int, else null."""
    expr = None
    for cond, code in reversed(pairs):
        expr = F.when(cond, F.lit(code)) if expr is None else F.when(cond, F.lit(code)).otherwise(expr)
    return expr.cast("int")
