"""Flight and ground times in minutes, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in seconds / 60 as a double, microseconds included."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    # timestamp_diff works on wall-clock values, so no time-zone shift enters.
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(60_000_000.0)


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the stored (wall) clock, as a long."""
    c = (F.col(col) if isinstance(col, str) else col).cast("timestamp_ntz")
    # Built from calendar parts: a difference of timestamps would go through the session's time zone.
    seconds = F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
