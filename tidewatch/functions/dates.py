"""Date parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year, month and day separated by '-', nothing else; one- or two-digit month and day.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def lenient_date(c: Column | str) -> Column:
    """Parse 'yyyy-m-d' text into a date; anything else, or an impossible day, gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_DATE_SHAPE), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
