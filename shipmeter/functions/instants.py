"""Timestamp arithmetic, parsing and formatting in UTC.

Spark's `to_date`, `date_format` and `timestampdiff` use the session time zone, which can shift merge
dates and distort durations across DST transitions. These functions are independent of that setting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Regex fragments for an ISO-8601 timestamp in extended format.
_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"T\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"

# Regex replacements that normalise the basic format and decimal commas to the extended format.
_TO_EXTENDED = {
    r"\A(\d{4})(\d{2})(\d{2})(?=T|\z)": "$1-$2-$3",
    r"T(\d{2})(\d{2})(\d{2})": "T$1:$2:$3",
    r"T(\d{2})(\d{2})": "T$1:$2",
    ",": ".",
}


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, truncated toward zero."""
    return _elapsed(start, end, MICROS_PER_SECOND)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours, truncated toward zero: 90 minutes gives 1 and -90 gives -1."""
    return _elapsed(start, end, MICROS_PER_SECOND * SECONDS_PER_HOUR)


def _elapsed(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(unit_micros)
    )


def seconds_to_hours(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that converts the columns from seconds to fractional hours."""
    return {name: F.col(name) / SECONDS_PER_HOUR for name in columns}


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the UTC start-of-day timestamp for a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def add_days(instant: Column | str, days: int) -> Column:
    """Add exactly `days` * 24 hours to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + days * SECONDS_PER_DAY * MICROS_PER_SECOND
    )


def date_array(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or an empty array if `start` is after `end`."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with `Z` or an offset; return null for any other input."""
    return _parse_basic_or_extended(text, _parse_extended_instant)


def parse_moment(text: Column) -> Column:
    """Parse like `parse_instant`, but also accept dates and timestamps with no offset, assuming UTC."""
    return _parse_basic_or_extended(text, _parse_extended_default_utc)


def _parse_basic_or_extended(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Parse `text`, normalising it to the extended format only if the first attempt fails."""
    extended = text
    for pattern, replacement in _TO_EXTENDED.items():
        extended = F.regexp_replace(extended, pattern, replacement)
    return F.coalesce(parse(text), F.when(text.rlike(r"\A\d{4}"), parse(extended)))


def _parse_extended_instant(text: Column) -> Column:
    match = F.regexp_extract(text, rf"\A{_DATE}{_TIME}{_OFFSET}\z", 0)
    return F.regexp_replace(match, r"(T\d{2}:\d{2})(?!:)", "$1:00").try_cast(
        "timestamp"
    )


def _parse_extended_default_utc(text: Column) -> Column:
    with_time = F.regexp_replace(text, rf"\A{_DATE}\z", "$0T00:00")
    return _parse_extended_instant(
        F.regexp_replace(with_time, rf"\A{_DATE}{_TIME}\z", "$0Z")
    )


def format_instant(instant: Column) -> Column:
    """UTC text like `2024-03-09T12:00:00Z`, with six more digits if there is a fraction."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY))
    micros = F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND))

    def format_part(separator: str, value: Column, width: int = 2) -> Column:
        return F.concat(
            F.lit(separator), F.lpad(value.cast("long").cast("string"), width, "0")
        )

    return F.concat(
        utc_date(instant).cast("string"),
        format_part("T", second_of_day / SECONDS_PER_HOUR),
        format_part(":", second_of_day % SECONDS_PER_HOUR / 60),
        format_part(":", second_of_day % 60),
        F.when(micros > 0, format_part(".", micros, 6)).otherwise(""),
        F.lit("Z"),
    )
