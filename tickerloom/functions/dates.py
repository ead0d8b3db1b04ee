"""Date and time expressions, all independent of the session time zone."""

import datetime as dt
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.numbers import ColumnOrName, as_column

# IANA zones that Spark supports although Java does not list them.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")

# Time zones of the largest exchanges. This list affects only performance, never results.
_COMMON_ZONES = (
    "America/New_York",
    "America/Toronto",
    "Asia/Hong_Kong",
    "Asia/Kolkata",
    "Asia/Shanghai",
    "Asia/Tokyo",
    "Australia/Sydney",
    "Europe/Berlin",
    "Europe/London",
    "Europe/Paris",
)
_EPOCH = dt.datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


@cache
def _iana_zones_sql() -> str:
    """Return the JVM's supported zones as one SQL list, which is far cheaper than 600 literals."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zones = {zone for zone in zone_ids if not zone.startswith("SystemV/")}
    return ", ".join(f"'{zone}'" for zone in sorted(zones.union(_FIXED_OFFSET_ZONES)))


def is_known_zone(tz_col: str) -> Column:
    """Check whether the named column holds an IANA time zone. Never returns null."""
    return F.expr(f"(`{tz_col}` IN ({_iana_zones_sql()})) IS TRUE")


def local_time(utc_col: str, tz_col: str) -> Column:
    """Convert a UTC timestamp to each row's time zone. Unknown zones yield null, not an error."""
    return F.when(
        is_known_zone(tz_col), F.convert_timezone(F.lit("UTC"), F.col(tz_col), utc_col)
    )


def local_date(utc_col: str, tz_col: str) -> Column:
    """Return the date of :func:`local_time`, using a fast path for common time zones.

    Unless the zone name is a literal, Spark parses it for every row, which takes longer than the
    conversion itself. Each common zone therefore gets its own branch.
    """
    epoch_seconds = whole_seconds_between(timestamp_literal(_EPOCH), utc_col)
    instant = F.timestamp_seconds(epoch_seconds)
    local_ts = F.coalesce(
        *[
            F.when(F.col(tz_col) == zone, F.from_utc_timestamp(instant, zone))
            for zone in _COMMON_ZONES
        ]
    )
    epoch_days = F.floor(F.unix_seconds(local_ts) / _SECONDS_PER_DAY).cast("int")
    # Skip the fast path before 1970, where truncating to seconds can round up into the next day.
    fast_path = F.when(
        F.col(utc_col) >= timestamp_literal(_EPOCH), F.date_from_unix_date(epoch_days)
    )
    return F.coalesce(fast_path, local_time(utc_col, tz_col).cast("date"))


def timestamp_literal(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def month_start(date: ColumnOrName = "date") -> Column:
    return F.trunc(date, "month")


def epoch_day(date: ColumnOrName = "date") -> Column:
    """Return days since the Unix epoch, for range windows over calendar days."""
    return F.unix_date(date)
