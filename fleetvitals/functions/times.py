"""Expressions for wall-clock timestamps.

All timestamps are `timestamp_ntz`. Spark's `date_format`, `date_trunc` and `timestampdiff` convert
such values through the session time zone, which shifts those that fall in a daylight-saving gap.
The expressions here avoid that conversion.
"""

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    expr,
    find_in_set,
    hour,
    lit,
    regexp_replace,
    substring,
    substring_index,
    upper,
    when,
)

from fleetvitals.functions.numbers import rounded_ratio

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

MINUTE = 60
HOUR = 3600
DAY = 86400


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from `start` to `end`."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start date {self.start} is after end date {self.end}")

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> "DateRange":
        """Parse two dates in YYYYMMDD or YYYY-MM-DD format, raising ValueError for anything else."""
        return cls(_parse_date(start), _parse_date(end))

    def contains(self, ts: Column) -> Column:
        return ts.cast("date").between(self.start.isoformat(), self.end.isoformat())


def _parse_date(text: str | None) -> dt.date:
    if not re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        raise ValueError(f"invalid date {text!r}: expected YYYYMMDD or YYYY-MM-DD")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"invalid date {text!r}: {error}") from None


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(ts: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `epoch_seconds`."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds_interval(1) * seconds


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the start of its hour."""
    return ts.cast("date").cast("timestamp_ntz") + seconds_interval(HOUR) * hour(ts)


def month_number(abbreviation: Column) -> Column:
    """Map an English month abbreviation (case-insensitive) to 1-12, or to 0 if it is not recognised."""
    return find_in_set(upper(abbreviation), lit(",".join(MONTHS)))


def format_wall_clock(ts: Column, date_pattern: str) -> Column:
    """Format a timestamp as the date in `date_pattern` followed by the time as HH:mm:ss."""
    time_of_day = substring(substring_index(ts.cast("string"), " ", -1), 1, 8)
    return concat(date_format(ts.cast("date"), date_pattern), lit(" "), time_of_day)


def format_duration(elapsed_seconds: Column) -> Column:
    """Format a human-readable duration, such as '59 Seconds', '60 Minutes', '1.5 Hour(s)' or '2 Day(s)'."""

    def with_unit(amount: Column, unit: str) -> Column:
        return concat(coalesce(amount.cast("string"), lit("")), lit(f" {unit}"))

    def to_one_decimal(unit_seconds: int) -> Column:
        tenths = rounded_ratio(elapsed_seconds, lit(unit_seconds // 10)).cast("string")
        return regexp_replace(regexp_replace(tenths, "([0-9])$", ".$1"), r"\.0$", "")

    return (
        when(elapsed_seconds < MINUTE, with_unit(elapsed_seconds, "Seconds"))
        .when(
            elapsed_seconds < HOUR,
            with_unit(rounded_ratio(elapsed_seconds, lit(MINUTE)), "Minutes"),
        )
        .when(elapsed_seconds < DAY, with_unit(to_one_decimal(HOUR), "Hour(s)"))
        .otherwise(with_unit(to_one_decimal(DAY), "Day(s)"))
    )
