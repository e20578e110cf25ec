"""Incrementally refresh the stored lead-time series after the facts for some days change."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.marts.lead_time import (
    build_lead_time_history,
    get_lead_time_counts,
    process_time_history,
)
from shipmeter.operators.trailing import DATE, LONG_LOOKBACK_DAYS
from shipmeter.periods import Period, expand_days
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import Table


def refresh_after_reload(
    mart: Table, facts: FactTable, period: Period, lookback: int = LONG_LOOKBACK_DAYS
) -> None:
    """Update the stored `process_time_history` after a period of `facts` was reloaded.

    Only the partitions within a window's length of that period are read.
    """
    if not mart.exists():
        mart.replace(process_time_history(facts.read(), lookback))
        return

    def load_counts(days: Iterable[date]) -> DataFrame:
        return get_lead_time_counts(facts.read_around(days))

    refresh_dates(
        mart, load_counts, period.days(), facts.last_day(pr.is_human()), lookback
    )


def refresh_dates(
    mart: Table,
    load_counts: Callable[[Iterable[date]], DataFrame],
    changed_days: Collection[date],
    end: date | None,
    lookback: int = LONG_LOOKBACK_DAYS,
) -> None:
    """Recompute the dates of `mart` that `changed_days` can affect, and keep its other rows.

    `load_counts` must return `get_lead_time_counts` output for at least the requested days. `end`
    is the new last date of the series, or None if no facts remain. When it changes, dates are added
    or removed even if their own windows did not change.
    """
    existing = mart.read() if mart.exists() else None
    old_end = get_last_date(mart)
    source_days = (
        [*changed_days, old_end] if old_end and end and old_end < end else changed_days
    )
    dates = {day for day in expand_days(source_days, 0, lookback) if end and day <= end}

    is_affected = F.col(DATE).isin(sorted(dates))
    counts = load_counts(expand_days(dates, lookback, 0))
    df = build_lead_time_history(counts, lookback, end).filter(is_affected)
    if existing is not None:
        df = df.unionByName(existing.filter(~is_affected & (F.col(DATE) <= F.lit(end))))
    mart.replace(df.hint("rebalance"))


def get_last_date(series: Table) -> date | None:
    """Return the last date of a stored series, or None if it is empty or missing."""
    return series.read().agg(F.max(DATE)).first()[0] if series.exists() else None
