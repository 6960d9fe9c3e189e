"""Posting dates: strict ISO calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """The date for text of the exact form 'YYYY-MM-DD' naming a real day, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))
