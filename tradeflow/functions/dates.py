"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.validation import strict_date

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_text(day: Column) -> Column:
    """A date written as ``yyyy-MM-dd``."""
    return F.date_format(day, "yyyy-MM-dd")


def normalize_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd`` and write it back; null if not a date."""
    return date_text(strict_date(text))


__all__ = ["utc_date", "date_text", "normalize_date", "strict_date"]
