"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col_of


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def full_month_name(c: Column | str) -> Column:
    """English month name ('January' ... 'December'); NULL for a NULL date."""
    return F.date_format(col_of(c), "MMMM")


def month_number_from_name(year: Column | str, month_name: Column | str) -> Column:
    """First day of the month given a year and an English month name."""
    text = F.concat_ws(" ", col_of(year).cast("string"), col_of(month_name))
    return F.try_to_date(text, "yyyy MMMM")


def monday_based_weekday(c: Column | str) -> Column:
    """Day of the week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col_of(c))


def epoch_seconds_to_local(epoch: Column | str, offset_seconds: Column | str) -> Column:
    """Zone-less wall-clock time of an epoch instant shifted by a UTC offset in seconds."""
    seconds = col_of(epoch).cast("long") + col_of(offset_seconds).cast("long")
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, origin)


def day_sequence(start: Column | str, end: Column | str) -> Column:
    """Every day from start to end inclusive; empty when end precedes start."""
    s, e = col_of(start), col_of(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
