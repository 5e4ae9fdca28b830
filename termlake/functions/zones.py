"""Wall-clock times, instants and landing times.

Calendar dates are unzoned wall times of the school's zone. :func:`wall_to_instant` maps a
wall time to the instant that the zone shows as that time. A wall time in the repeated
autumn hour is read as standard time (the later instant), and one in the skipped spring
hour with the standard offset, which is what the original job's time-zone library did.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.columns import q

SCHOOL_ZONE = "US/Eastern"


def _utc_wall(wall: Column, tz: str) -> Column:
    # Spark resolves a repeated hour to its first (daylight) instant. Shifting by an hour,
    # converting and shifting back gives the standard-time reading there and agrees
    # everywhere else, including inside the skipped hour.
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    direct = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)
    shifted = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall + hour) - hour
    return F.greatest(direct, shifted)


def ntz_utc_to_instant(utc_wall: Column) -> Column:
    """A ``timestamp_ntz`` holding UTC wall time, as a ``timestamp`` instant."""
    seconds = F.date_format(utc_wall, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(
        F.year(utc_wall),
        F.month(utc_wall),
        F.dayofmonth(utc_wall),
        F.hour(utc_wall),
        F.minute(utc_wall),
        seconds,
        F.lit("UTC"),
    )


def wall_to_instant(wall: Column, tz: str = SCHOOL_ZONE) -> Column:
    """The instant of an unzoned wall time in ``tz``; independent of the session zone."""
    wall = wall.cast("timestamp_ntz")
    return ntz_utc_to_instant(_utc_wall(wall, tz))


def wall_literal(value: str | dt.datetime) -> Column:
    """A wall-time parameter as a ``timestamp_ntz`` literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(value)))


def instant_literal(value: str | dt.datetime) -> Column:
    """A UTC instant parameter (``YYYY-MM-DD HH:MM:SS``) as a ``timestamp`` literal."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return ntz_utc_to_instant(F.to_timestamp_ntz(F.lit(str(value))))


def localize_timestamps(
    df: DataFrame, cols: Iterable[str], tz: str = SCHOOL_ZONE
) -> DataFrame:
    """Replace each wall-time column in ``cols`` by its instant in ``tz``."""
    targets = set(cols)
    return df.select(
        *[wall_to_instant(q(n), tz).alias(n) if n in targets else q(n) for n in df.columns]
    )


def landed_at(batch: Column) -> Column:
    """Landing instant from a batch folder name ``yyyyMMddTHHmmssZ-NNN-NNNNN``."""
    return F.try_to_timestamp(F.substring(batch, 1, 16), F.lit("yyyyMMdd'T'HHmmssX")).cast(
        "timestamp"
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
