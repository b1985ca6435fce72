"""Column expressions for calendar days and ledger stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.config import LEDGER_DATE_FORMAT


def as_date_literal(value: dt.date | str) -> Column:
    """A DATE literal from a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def day_sequence(start: Column, end: Column) -> Column:
    """Every calendar day from start to end inclusive, empty when start > end.

    ``sequence`` counts down on reversed bounds, so it is guarded.
    """
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>")
    )


def parse_iso_date(col: Column) -> Column:
    """A ``yyyy-MM-dd`` text as DATE; null when it is not one (spaces ignored)."""
    text = F.trim(col)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.try_to_timestamp(text, F.lit(LEDGER_DATE_FORMAT)).cast("date"),
    )


def parse_processing_stamp(col: Column) -> Column:
    """A ledger processing stamp as a wall-clock TIMESTAMP_NTZ.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and a bare ``yyyy-MM-dd`` (midnight);
    anything else is null. Surrounding spaces are ignored.
    """
    text = F.trim(col)
    known = text.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")
    return F.when(known, text.try_cast("timestamp_ntz"))  # never passes through the session's time zone


def key_date(key: Column) -> Column:
    """The delivery date that an object key starts with (first 10 characters)."""
    return parse_iso_date(F.substring(key, 1, 10))


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    # dayofweek: Sunday = 1 ... Saturday = 7; Monday is 2.
    return F.date_sub(date, (F.dayofweek(date) + F.lit(5)) % F.lit(7))
