"""Time ranges passed to jobs as parameters. Dates and times without an offset are read as UTC."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Moment = str | date | datetime


def utc_today() -> date:
    """Return the current date in UTC, regardless of the local time zone."""
    return datetime.now(UTC).date()


def to_instant(moment: Moment) -> datetime:
    """Convert a date, datetime or ISO-8601 string to a UTC datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def expand_days(days: Iterable[date], days_before: int, days_after: int) -> set[date]:
    """Return `days` plus all dates up to `days_before` earlier or `days_after` later."""
    return {
        day + timedelta(days=offset)
        for day in days
        for offset in range(-days_before, days_after + 1)
    }


@dataclass(frozen=True)
class Period:
    """A time range with inclusive start and end."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def of(
        cls,
        start: Moment | None = None,
        end: Moment | None = None,
        today: date | None = None,
    ) -> Period:
        """Create a period. `end` defaults to 00:00 UTC today, `start` to one day before `end`."""
        end_time = to_instant(end or today or utc_today())
        return cls(
            to_instant(start) if start else end_time - timedelta(days=1), end_time
        )

    @property
    def label(self) -> str:
        """A name for the period that is safe in paths and SQL."""
        return f"{self.start:%Y%m%dT%H%M%S}-{self.end:%Y%m%dT%H%M%S}"

    def contains(self, column: str) -> Column:
        """Check whether a timestamp column falls within the period; null for a null timestamp."""
        return F.col(column).between(F.lit(self.start), F.lit(self.end))

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Check whether the closed interval between two timestamp columns overlaps the period."""
        return (F.col(start_col) <= F.lit(self.end)) & (
            F.col(end_col) >= F.lit(self.start)
        )

    def days(self) -> set[date]:
        """Return the UTC dates that overlap the period."""
        start_date = self.start.date()
        end_date = self.end.date()
        return expand_days([start_date], 0, (end_date - start_date).days)

    def slices(self, max_days: int) -> list[Period]:
        """Split into periods of at most `max_days`, newest first. Adjacent ones share a boundary."""
        step = timedelta(days=max_days)
        num_slices = max(1, math.ceil((self.end - self.start) / step))
        boundaries = [self.end - step * index for index in range(num_slices)] + [
            self.start
        ]
        return [Period(start, end) for end, start in zip(boundaries, boundaries[1:])]
