"""String column expressions with line-oriented splitting and trimming rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what a JVM-style trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def split_keep_inner(col: Column, sep: str) -> Column:
    """Split on a one-character separator, keeping leading and inner empty pieces.

    Trailing empty pieces are dropped, an empty string gives one empty piece and
    a string made only of separators gives no piece at all. NULL stays NULL.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    stripped = F.rtrim(col, F.lit(sep))
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def trim_control(col: Column) -> Column:
    """Remove every character at or below U+0020 from both ends."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def collapse_whitespace(col: Column) -> Column:
    """Turn each run of spaces and tabs into one space and strip the ends."""
    return F.btrim(F.regexp_replace(col, "[ \t]+", " "), F.lit(" "))


def code_points(col: Column) -> Column:
    """The string as an array of one-code-point strings (emoji stay whole)."""
    return F.split(col, "", -1)


def is_signed_integer(col: Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return col.rlike(r"^[+-]?[0-9]+\z")


def to_int_strict(col: Column) -> Column:
    """Integer value of an optionally signed decimal in int range, else NULL."""
    return F.when(is_signed_integer(col), col.try_cast("int"))
