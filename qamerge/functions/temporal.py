"""Time arithmetic on time-zone-free timestamps.

Stored timestamps are ``timestamp_ntz``.  Spark's ``date_trunc`` and
``timestamp_diff`` convert through the session time zone, which shifts values
around daylight-saving changes; these helpers stay on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` (wall clock, no time zone)."""
    iv = _col(end) - _col(start)
    return (F.extract(F.lit("DAY"), iv).cast("long") * F.lit(86_400_000_000)
            + F.extract(F.lit("HOUR"), iv).cast("long") * F.lit(3_600_000_000)
            + F.extract(F.lit("MINUTE"), iv).cast("long") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), iv) * F.lit(1_000_000)).cast("long"))


def hours_between(start, end) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def month_start(ts) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def day_start(ts) -> Column:
    """Midnight of the day, as ``timestamp_ntz``."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """The timestamp truncated to the hour, as ``timestamp_ntz``."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


EPOCH_NTZ = "1970-01-01 00:00:00"


def to_event_time(ts) -> Column:
    """A ``timestamp_ntz`` as the instant with the same wall clock in UTC (for watermarks).

    Streaming watermarks need an instant type; going through tz-free epoch
    microseconds keeps the mapping independent of the session time zone.
    """
    return F.timestamp_micros(micros_between(F.lit(EPOCH_NTZ).cast("timestamp_ntz"), _col(ts)))


def from_event_time(ts) -> Column:
    """Inverse of ``to_event_time``: back to the ``timestamp_ntz`` wall clock."""
    micros = F.unix_micros(_col(ts))
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), micros.cast("decimal(20,0)") / F.lit(1_000_000))
