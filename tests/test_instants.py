"""Tests for timestamp arithmetic, parsing and periods."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shipmeter.functions import instants
from shipmeter.periods import Period, expand_days, to_instant, utc_today
from tests.builders import collect_rows


@pytest.fixture
def value_of(spark):
    return lambda column: collect_rows(spark.range(1).select(column))[0][0]


def timestamp_lit(text):
    return F.lit(to_instant(text))


@pytest.mark.parametrize(
    ("start", "end", "seconds", "hours"),
    [
        ("2024-01-01T08:30", "2024-01-01T10:00", 5400, 1),
        ("2024-01-01T10:00", "2024-01-01T08:30", -5400, -1),
        ("2024-01-01T00:00:00.6", "2024-01-01T01:00:00.5", 3599, 0),
        ("2024-01-01T00:00:00.5", "2024-01-01T00:00", 0, 0),
        ("2024-03-10T04:00", "2024-03-10T16:00", 43200, 12),
    ],
)
def test_durations_are_elapsed_time_truncated_toward_zero(
    value_of, start, end, seconds, hours
):
    assert (
        value_of(instants.seconds_between(timestamp_lit(start), timestamp_lit(end)))
        == seconds
    )
    assert (
        value_of(instants.hours_between(timestamp_lit(start), timestamp_lit(end)))
        == hours
    )


@pytest.mark.parametrize(
    "text",
    [
        "2024-01-02T00:00:00Z",
        "2024-03-10T02:30:00.000120Z",
        "1969-12-31T23:59:59.500000Z",
    ],
)
def test_date_conversion_and_formatting_use_utc(value_of, text):
    assert value_of(instants.utc_date(timestamp_lit(text))) == date.fromisoformat(
        text[:10]
    )
    assert value_of(
        instants.utc_midnight(instants.utc_date(timestamp_lit(text)))
    ) == to_instant(text[:10])
    assert value_of(instants.format_instant(timestamp_lit(text))) == text


@pytest.mark.parametrize(
    "text",
    [
        "2024-02-29T01:02:03Z",
        "2024-02-29T01:02:03.123456789+09:00",
        "2024-02-29T01:02:03-0330",
        "2024-02-29T01:02:03+09",
        "2024-02-29T01:02Z",
        "20240229T010203Z",
        "20240229T0102-0330",
        "2024-01-01T00:00:00,5Z",
    ],
)
def test_parse_instant_accepts_any_utc_offset(value_of, text):
    assert value_of(instants.parse_instant(F.lit(text))) == to_instant(text)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "now",
        "2024",
        "2023-02-29T00:00:00Z",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00Z\n",
    ],
)
def test_parse_moment_returns_null_for_invalid_input(value_of, text):
    assert value_of(instants.parse_moment(F.lit(text))) is None


@pytest.mark.parametrize("text", ["2024-05-01", "2024-05-01T06:00:00"])
def test_only_parse_moment_accepts_missing_offset(value_of, text):
    assert value_of(instants.parse_instant(F.lit(text))) is None
    assert value_of(instants.parse_moment(F.lit(text))) == to_instant(text)


def test_date_array_is_empty_for_reversed_range(value_of):
    start, end = date(2024, 1, 1), date(2024, 1, 2)
    assert value_of(instants.date_array(F.lit(start), F.lit(end))) == [start, end]
    assert value_of(instants.date_array(F.lit(end), F.lit(start))) == []


def test_period_defaults_to_yesterday():
    assert Period.of(today=date(2024, 3, 1)) == Period.of("2024-02-29", "2024-03-01")
    assert Period.of(end="2024-03-01T09:00+09:00") == Period.of(
        "2024-02-29", "2024-03-01"
    )
    assert utc_today() <= Period.of().end.date() <= utc_today()


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period.of("2024-01-02", "2024-01-01")


def test_slices_cover_period_newest_first():
    assert Period.of("2024-01-01", "2024-01-10").slices(7) == [
        Period.of("2024-01-03", "2024-01-10"),
        Period.of("2024-01-01", "2024-01-03"),
    ]
    zero_length_period = Period.of("2024-01-01", "2024-01-01")
    assert zero_length_period.slices(7) == [zero_length_period]


def test_period_days_include_start_and_end_dates():
    days = Period.of("2024-01-01T23:00", "2024-01-03").days()
    assert days == expand_days([date(2024, 1, 2)], 1, 1)
    assert len(days) == 3
