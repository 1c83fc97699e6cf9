"""Column expressions used across the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation, and none depends on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.schemas import NETWORK_TIME_ZONE

# Separator between the two terminal stations in a route's long name.
TERMINAL_SEPARATOR = " - "

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(day: dt.date | str | Column) -> Column:
    """A day parameter as a DATE column: a literal for a date or text, or a given column."""
    if isinstance(day, Column):
        return day
    return F.lit(str(day)).cast("date")


def terminal_station(name: Column | str, part: int) -> Column:
    """Part ``part`` (1 or 2) of a route name split on the exact text ' - '.

    Part 1 is the whole name when there is no separator, part 2 is then ''. Nothing is
    trimmed and NULL stays NULL.
    """
    return F.split_part(_col(name), F.lit(TERMINAL_SEPARATOR), F.lit(part))


def split_terminals(name: Column | str = "route_long_name") -> list[Column]:
    """The first and second terminal stations of a route name, as two named columns."""
    return [
        terminal_station(name, 1).alias("terminal_station_1"),
        terminal_station(name, 2).alias("terminal_station_2"),
    ]


def table_name_from_path(member: Column | str) -> Column:
    """The GTFS table a zip member belongs to: its last path segment without a final '.txt'."""
    return F.regexp_replace(F.substring_index(_col(member), "/", -1), r"\.txt\z", "")


def default_missing_event(value: Column | str) -> Column:
    """An absent event, or an unset time or delay, reads as 0."""
    return F.coalesce(_col(value), F.lit(0).cast("bigint"))


def zero_time_to_null(epoch: Column | str) -> Column:
    """An epoch of 0 means 'no time' and becomes NULL."""
    return F.nullif(_col(epoch), F.lit(0).cast("bigint"))


def epoch_to_timestamp(epoch: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ holding the UTC wall-clock time.

    Adding seconds to a zone-less epoch keeps the result independent of the session zone,
    unlike casting ``timestamp_seconds`` to TIMESTAMP_NTZ.
    """
    return F.timestamp_add("SECOND", _col(epoch).cast("bigint"), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def local_date(instant: Column | str, zone: str = NETWORK_TIME_ZONE) -> Column:
    """The calendar day in ``zone`` of an instant (a TIMESTAMP with local time zone).

    The cast to TIMESTAMP_NTZ and the two-argument ``convert_timezone`` both use the session
    zone, so the two uses cancel and the day does not depend on it.
    """
    return F.to_date(F.convert_timezone(None, F.lit(zone), _col(instant).cast("timestamp_ntz")))


def utc_to_local(wall_clock_utc: Column | str, zone: str = NETWORK_TIME_ZONE) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as the wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(wall_clock_utc))


def local_to_utc(wall_clock_local: Column | str, zone: str = NETWORK_TIME_ZONE) -> Column:
    """A wall-clock TIMESTAMP_NTZ in ``zone`` as the UTC wall-clock time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(wall_clock_local))


def local_hour(wall_clock_utc: Column | str, zone: str = NETWORK_TIME_ZONE) -> Column:
    """Hour of the day (0 to 23) in ``zone`` of a UTC wall-clock time."""
    return F.hour(utc_to_local(wall_clock_utc, zone))


_CLOCK = r"\A(\d{1,6}):(\d\d):(\d\d)\z"


def clock_seconds(clock: Column | str) -> Column:
    """Seconds after midnight of a GTFS clock time ``H:MM:SS``; hours may pass 23.

    NULL or malformed strings give NULL.
    """
    c = _col(clock)
    seconds = (
        F.regexp_extract(c, _CLOCK, 1).cast("bigint") * 3600
        + F.regexp_extract(c, _CLOCK, 2).cast("bigint") * 60
        + F.regexp_extract(c, _CLOCK, 3).cast("bigint")
    )
    return F.when(c.rlike(_CLOCK), seconds)


def yyyymmdd_to_date(value: Column | str) -> Column:
    """A GTFS ``YYYYMMDD`` number as a DATE, NULL when it is not a valid day of eight digits."""
    digits = _col(value).cast("string")
    return F.when(digits.rlike(r"\A\d{8}\z"), F.try_to_date(digits, "yyyyMMdd"))


def date_to_yyyymmdd(day: Column | str) -> Column:
    """A DATE as the GTFS ``YYYYMMDD`` number."""
    return F.date_format(_col(day), "yyyyMMdd").cast("bigint")


def path_date(path: Column | str, pattern: str) -> Column:
    """The ``YYYY-MM-DD`` day captured by group 1 of ``pattern`` in a path, as a DATE."""
    return F.try_to_date(F.regexp_extract(_col(path), pattern, 1), "yyyy-MM-dd")
