"""Time bucketing and local calendar expressions, all independent of the session time zone."""

import math
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sin,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

LOCAL_ZONE = "Asia/Shanghai"

BUCKET_SECONDS = 1800
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
BUCKETS_PER_HOUR = HOUR_SECONDS // BUCKET_SECONDS
BUCKETS_PER_DAY = DAY_SECONDS // BUCKET_SECONDS


def floor_to_bucket(
    epoch_seconds: Column, width: int | Column = BUCKET_SECONDS, utc_offset: int = 0
) -> Column:
    """Return the start timestamp of the bucket containing ``epoch_seconds``.

    Buckets are ``width`` seconds long and aligned to midnight ``utc_offset`` seconds east of UTC.
    """
    whole_seconds = floor(epoch_seconds)
    return timestamp_seconds(whole_seconds - pmod(whole_seconds + utc_offset, width))


def shift_time(timestamp: Column | str, seconds: int | Column) -> Column:
    """Shift a timestamp by elapsed seconds, regardless of daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )


def to_local_seconds(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00 in ``zone``."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def local_day(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return date_from_unix_date(
        floor(to_local_seconds(timestamp, zone) / DAY_SECONDS).cast("int")
    )


def local_midnight(day: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the start of a date in ``zone`` as epoch seconds."""
    wall_clock = timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)
    return unix_seconds(to_utc_timestamp(wall_clock, zone))


def hour_of_day(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the fractional local hour, e.g. 8.5 for 08:30."""
    return pmod(to_local_seconds(timestamp, zone), DAY_SECONDS) / HOUR_SECONDS


def day_of_week(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local weekday, from 0 (Monday) to 6 (Sunday)."""
    return weekday(local_day(timestamp, zone))


def encode_time_of_day(
    timestamp: Column | str, zone: str = LOCAL_ZONE
) -> tuple[Column, Column]:
    """Cyclically encode the local time of day as (sine, cosine), so 23:30 is close to midnight."""
    angle = hour_of_day(timestamp, zone) * (2 * math.pi) / 24
    return sin(angle), cos(angle)


def format_local_time(epoch_seconds: int | None, zone: str = LOCAL_ZONE) -> str | None:
    """Format epoch seconds as local time with a UTC offset, for logging."""
    return (
        None
        if epoch_seconds is None
        else str(datetime.fromtimestamp(epoch_seconds, ZoneInfo(zone)))
    )
