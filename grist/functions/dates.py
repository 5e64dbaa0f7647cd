"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(date: Column) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(date, "yyyy-MM")


def month_key_of_text(yyyymmdd: Column) -> Column:
    """``YYYY-MM`` of a ``YYYYMMDD`` text date, taken by position (no parsing)."""
    return F.concat(F.substring(yyyymmdd, 1, 4), F.lit("-"), F.substring(yyyymmdd, 5, 2))


def parse_yyyymmdd(text: Column) -> Column:
    """DATE from eight-digit ``YYYYMMDD`` text; NULL when the text is not a real calendar date."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def epoch_seconds(ts: Column) -> Column:
    """Fractional seconds since 1970-01-01 UTC (timestamps without zone are read as UTC)."""
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000.0)


def utc_date_of_epoch_text(seconds_text: Column) -> Column:
    """UTC calendar date of epoch seconds held as text."""
    return F.to_date(F.timestamp_seconds(seconds_text.try_cast("bigint")))


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(date) > 4


def iso_year(date: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    return F.weekofyear(date).cast("int")
