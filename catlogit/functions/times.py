"""Time literals and buckets for zone-free (``TIMESTAMP_NTZ``) event times.

Log timestamps are stored without a zone and read as UTC.  Literals are built
from text and cast to ``timestamp_ntz`` so that neither the session time zone
nor the Python process's zone can shift a window bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, a date or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def day_of(ts) -> Column:
    """Calendar date of a zone-free timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def hour_of(ts) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp (exact, zone-free)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), c)
