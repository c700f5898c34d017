"""Calendar expressions over timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: str) -> Column:
    """The Monday on or before the timestamp's day, as a date."""
    return F.to_date(F.date_trunc("week", F.col(ts)))


def month_start(ts: str) -> Column:
    """The first day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def midnight(ts: str) -> Column:
    """The timestamp set to midnight of its own day, keeping a zone-free type."""
    return F.to_date(F.col(ts)).cast("timestamp_ntz")


def day_number(ts: str) -> Column:
    """Days since 1970-01-01, for calendar-day window frames."""
    return F.unix_date(F.to_date(F.col(ts)))


def text_to_date(c: str, formats: tuple[str, ...] = ("yyyy-MM-dd", "MMMM d, yyyy", "M/d/yyyy")) -> Column:
    """A date read from text in the first of ``formats`` that fits; NULL when none does."""
    return F.coalesce(*[F.try_to_date(F.col(c), f) for f in formats])
