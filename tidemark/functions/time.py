"""Time expressions: window bound texts, zones, intervals and durations.

All times are zone-less (``timestamp_ntz``).  A planned tick is read as UTC
and shown as wall-clock time in the object's zone; a zone that is not an
IANA name exactly as written counts as UTC.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bound texts stored by the planner: 'YYYY-MM-DD HH:MM:SS', a 'T' also accepted.
_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# Configuration time texts: a date, optionally followed by a blank or 'T' and a time.
_CONFIG_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
_NOT_ZONES = {"Factory", "localtime", "posixrules", "leapseconds", "tzdata.zi", "zone.tab"}


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    """IANA zone names known to the tz database, exactly as written."""
    return tuple(sorted(z for z in zoneinfo.available_timezones() if z not in _NOT_ZONES))


_ZONE_ARRAYS: dict[int, Column] = {}


def _zone_array() -> Column:
    """All IANA names as one array literal, built once per Spark context (one SQL parse)."""
    from pyspark import SparkContext

    key = id(SparkContext._active_spark_context)
    if key not in _ZONE_ARRAYS:
        names = ", ".join("'" + z.replace("'", "''") + "'" for z in iana_zone_names())
        _ZONE_ARRAYS[key] = F.expr(f"array({names})")
    return _ZONE_ARRAYS[key]


# IANA names that Java's zone list lacks, and the same zones under names that it has.
JAVA_NAMES = {"ROC": "Asia/Taipei", "GMT+0": "GMT", "GMT-0": "GMT"}


def is_iana_zone(zone: Column | str) -> Column:
    zone = F.col(zone) if isinstance(zone, str) else zone
    return F.coalesce(F.array_contains(_zone_array(), zone), F.lit(False))


def safe_zone(zone: Column | str) -> Column:
    """The zone name when it is an IANA name as written, else 'UTC'."""
    zone = F.col(zone) if isinstance(zone, str) else zone
    known = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in JAVA_NAMES.items() for x in pair]), zone), zone)
    return F.when(is_iana_zone(zone), known).otherwise(F.lit("UTC"))


def wall_clock(t: Column | str, zone: Column | str) -> Column:
    """Zone-less time ``t`` read as UTC, shown as wall-clock time in ``zone``."""
    t = F.col(t) if isinstance(t, str) else t
    return F.convert_timezone(F.lit("UTC"), safe_zone(zone), t)


def hour_start(t: Column | str) -> Column:
    """The start of a zone-less time's hour, whatever hours the session's time zone skips or repeats."""
    t = _col(t)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.extract(F.lit("SECOND"), t))


def shift_seconds(t: Column | str, seconds: Column | str | int) -> Column:
    """``t`` plus a whole number of seconds (wall-clock arithmetic on zone-less times)."""
    t = F.col(t) if isinstance(t, str) else t
    s = F.lit(seconds) if isinstance(seconds, int) else (F.col(seconds) if isinstance(seconds, str) else seconds)
    return t + F.make_dt_interval(secs=s.cast("decimal(18,6)"))


def parse_bound_text(text: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T') as a zone-less time; null if missing or invalid."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(_DATETIME_TEXT),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def parse_config_time(text: Column | str) -> Column:
    """A configuration time text (date, optional time after blank or 'T'); null if invalid."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(_CONFIG_TIME_TEXT),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def format_time(t: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp as text, e.g. the planner's bound texts or a day key."""
    return F.date_format(t, pattern)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_seconds(start: Column | str, end: Column | str, digits: int = 3) -> Column:
    """Seconds from ``start`` to ``end`` at microsecond precision, rounded half to even."""
    return F.bround(micros_between(start, end) / F.lit(1_000_000.0), digits)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(t: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less wall-clock time."""
    return micros_between(_epoch(), t)


def micros_to_ntz(micros: Column) -> Column:
    """Inverse of :func:`ntz_micros`."""
    return _epoch() + F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")


def year_bounds(anchor: Column | str, years_back: int, years_ahead: int) -> tuple[Column, Column]:
    """Year-aligned range around ``anchor``: from January 1 ``years_back`` years earlier to January 1
    ``years_ahead`` years after the anchor's year (exclusive)."""
    year_start = F.trunc(_col(anchor), "year")
    lo = F.add_months(year_start, -12 * years_back)
    hi = F.add_months(year_start, 12 * (years_ahead + 1))
    return lo.cast("timestamp_ntz"), hi.cast("timestamp_ntz")
