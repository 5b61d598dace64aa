"""Parsing of the retail invoice time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice time layout: month/day/year hour:minute, no leading zeros required.
INVOICE_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _fields(col: Column) -> list[Column]:
    """Year, month, day, hour and minute of invoice time text, as ints.

    One split serves all five fields. Only the year is gated by the full
    pattern check, so the split and casts are evaluated unconditionally and
    Spark computes the repeated split once per row (common subexpression
    elimination); a NULL year makes the whole timestamp NULL.
    """
    parts = F.split(col, "[/ :]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    return [F.when(col.rlike(INVOICE_TIME_PATTERN), part(2)), part(0), part(1), part(3), part(4)]


def parse_invoice_ts(col: Column) -> Column:
    """``M/d/yyyy H:mm`` text as a local timestamp (timestamp_ntz), else NULL.

    The fields are validated by pattern and assembled with
    ``try_make_timestamp_ntz`` so the result never depends on the session
    time zone and impossible dates (month 13, 30 February) become NULL.
    """
    return F.try_make_timestamp_ntz(*_fields(col), F.lit(0))


def parse_any_invoice_ts(col: Column) -> Column:
    """As ``parse_invoice_ts``, and ``yyyy-MM-dd HH:mm:ss`` text too."""
    other = F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), col.try_cast("timestamp_ntz"))
    return F.coalesce(parse_invoice_ts(col), other)


def parse_invoice_date(col: Column) -> Column:
    """Calendar date of ``M/d/yyyy H:mm`` text, NULL when it does not parse."""
    return F.to_date(parse_invoice_ts(col))


def hour_start(ts: Column) -> Column:
    """Start of the clock hour of a local time (timestamp_ntz), independent of time zones."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a local time's wall clock (no time zone applied)."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return F.unix_micros(
        F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit("UTC"))
    )


def hours_between(start: Column, end: Column) -> Column:
    """Wall-clock hours from ``start`` to ``end`` (local times) as a double."""
    return (wall_micros(end) - wall_micros(start)) / F.lit(3_600_000_000.0)
