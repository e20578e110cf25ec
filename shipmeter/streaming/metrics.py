"""Streaming jobs that update metrics as pull requests arrive. Each job returns its output table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.marts.lead_time import get_lead_time_counts
from shipmeter.marts.refresh import get_last_date, refresh_dates
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.pull_requests import filter_releases
from shipmeter.operators.quantiles import FREQUENCY, VALUE
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.operators.trailing import (
    DATE,
    DAY,
    LONG_LOOKBACK_DAYS,
    explode_trailing_windows,
)
from shipmeter.operators.versions import collapse_groups, latest_per_key, union_all
from shipmeter.periods import expand_days, utc_today
from shipmeter.schemas import REPOSITORY, TEAM
from shipmeter.session import checkpoint
from shipmeter.sources.catalog import define_view
from shipmeter.sources.fact_table import DatePartitionedTable, Grain
from shipmeter.sources.key_index import FILE_ROWS, KEY_HASH, KeyIndex, key_hash
from shipmeter.sources.tables import Table
from shipmeter.streaming.batches import (
    COMPACTION_INTERVAL,
    collect_distinct_days,
    run_available,
)

_PENDING = "shipmeter.pending"


def stream_daily_merges(
    merges: DataFrame, name: str, checkpoint_folder: str, grain: Grain = "day"
) -> Table:
    """Count distinct merges per day and repository, both total and human-authored.

    Ids are stored in `<name>_seen`, so merges are deduplicated however late a duplicate arrives.
    """
    counts = DatePartitionedTable(merges.sparkSession, name, DATE, grain)
    seen = DatePartitionedTable(merges.sparkSession, f"{name}_seen", DATE, counts.grain)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        partitions = seen.combine(
            batch_df, partial(collapse_groups, keys=[DATE, REPOSITORY, "id"])
        )
        counts.replace_partitions(
            seen.read_partitions(partitions)
            .groupBy(DATE, REPOSITORY)
            .agg(
                F.count("*").alias("pr_count"),
                F.count_if("by_human").alias("human_count"),
            )
        )

    events_df = merges.select(
        pr.merge_day().alias(DATE),
        pr.repository(),
        "id",
        pr.is_human().alias("by_human"),
    )
    run_available(events_df, process_batch, counts, checkpoint_folder)
    return counts


def stream_deploy_count_by_team(
    merges: DataFrame,
    team_repos_df: DataFrame,
    name: str,
    checkpoint_folder: str,
    grain: Grain = "day",
    lookback: int = LONG_LOOKBACK_DAYS,
    rule: ReleaseRule = DEFAULT_RULE,
) -> Table:
    """Maintain each team's release count and latest release time over a trailing window.

    Daily counts per repository are stored in `<name>_daily`, and each batch reaggregates the dates
    it affects. A release is added to all its windows at once, so filter the output with
    `drop_future_dates`. `team_repos_df` must be the same in every run; rebuild from scratch after
    a reorganisation.
    """
    counts = DatePartitionedTable(merges.sparkSession, name, DATE, grain)
    daily = DatePartitionedTable(merges.sparkSession, f"{name}_daily", DAY, grain)
    team_repos_df = checkpoint(team_repos_df)
    aggs = (
        F.sum("deploy_count").alias("deploy_count"),
        F.max("last_release_at").alias("last_release_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _add_batch_to_totals(daily, batch_df, batch_id, [REPOSITORY, DAY], aggs)
        dates = expand_days(collect_distinct_days(batch_df, DAY), 0, lookback)
        releases_df = attribute_to_teams(
            daily.read_around(expand_days(dates, lookback, 0)), team_repos_df
        )
        team_days_df = releases_df.groupBy(TEAM, DAY).agg(*aggs)
        windows_df = explode_trailing_windows(team_days_df, lookback).filter(
            F.col(DATE).isin(sorted(dates))
        )
        updated_df = checkpoint(windows_df.groupBy(DATE, TEAM).agg(*aggs))
        # Counts and timestamps never decrease, so the maximum is always the latest value.
        counts.combine(updated_df, partial(collapse_groups, keys=[DATE, TEAM]))

    events_df = filter_releases(merges, rule).select(
        pr.repository(),
        pr.merge_day().alias(DAY),
        F.lit(1).alias("deploy_count"),
        F.col("mergedAt").alias("last_release_at"),
    )
    run_available(events_df, process_batch, counts, checkpoint_folder)
    return counts


def _add_batch_to_totals(
    table: DatePartitionedTable,
    batch_df: DataFrame,
    batch_id: int,
    keys: list[str],
    aggs: Sequence[Column],
) -> None:
    """Aggregate a batch into `table` by `keys`. The latest stays separate for idempotent replay."""
    batch_totals_df = (
        batch_df.groupBy(*keys).agg(*aggs).withColumn("batch_id", F.lit(batch_id))
    )

    def add_batch(df: DataFrame) -> DataFrame:
        previous_df = df.filter(~F.col("batch_id").eqNullSafe(batch_id))
        return union_all(batch_totals_df, previous_df.groupBy(*keys).agg(*aggs))

    table.combine(batch_totals_df, add_batch)


def drop_future_dates(df: DataFrame, today: date | None = None) -> DataFrame:
    """Filter a daily series to dates on or before `today` (by default the current UTC date)."""
    return df.filter(F.col(DATE) <= F.lit(today or utc_today()))


def stream_process_time_history(
    merges: DataFrame,
    name: str,
    checkpoint_folder: str,
    grain: Grain = "day",
    lookback: int = LONG_LOOKBACK_DAYS,
) -> Table:
    """Maintain the organisation-wide count and exact median lead time over a trailing window.

    Daily lead time frequencies are stored in `<name>_lead_times`. Each batch recomputes only the
    dates it affects.
    """
    mart = Table(merges.sparkSession, name)
    lead_times = DatePartitionedTable(
        merges.sparkSession, f"{name}_lead_times", DAY, grain
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _add_batch_to_totals(
            lead_times,
            batch_df,
            batch_id,
            [DAY, VALUE],
            [F.sum(FREQUENCY).alias(FREQUENCY)],
        )
        days = collect_distinct_days(batch_df, DAY)
        end_date = max(filter(None, [*days, get_last_date(mart)]), default=None)
        refresh_dates(mart, lead_times.read_around, days, end_date, lookback)

    run_available(get_lead_time_counts(merges), process_batch, mart, checkpoint_folder)
    return mart


def stream_unreleased_changes(
    merges: DataFrame,
    name: str,
    checkpoint_folder: str,
    rule: ReleaseRule = DEFAULT_RULE,
    compact_every: int = COMPACTION_INTERVAL,
    file_rows: int = FILE_ROWS,
) -> Table:
    """Track each repository's latest release and the changes merged since.

    Each batch looks up its repositories' pending changes in an index (`file_rows` rows per file)
    and appends their new states to `<name>_states`. The view `name` exposes the latest state per
    repository, and older states are dropped every `compact_every` batches. The latest release time
    never decreases, so the index can discard released changes when it compacts its runs.
    """
    spark = merges.sparkSession
    summary = Table(spark, name)
    states = Table(spark, f"{name}_states")
    aggs = {
        "last_release_at": F.max("released_at"),
        "waiting_count": F.count_distinct("id"),
        "oldest_waiting_at": F.min("mergedAt"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(_drop_released_merges(batch_df))
        index = KeyIndex(
            states, states.get_property(_PENDING), incoming_df.schema, file_rows
        )
        existing_df = index.find(
            incoming_df.filter(F.col("mergedAt").isNull()).select(KEY_HASH)
        )
        version = states.version()
        state_df = (
            _drop_released_merges(incoming_df.unionByName(existing_df))
            .groupBy(REPOSITORY)
            .agg(*(agg.alias(column) for column, agg in aggs.items()))
            .withColumn("turn", F.lit(version.number if version else 0))
        )
        index.add(incoming_df, _drop_released_merges)
        properties = {_PENDING: index.note()}
        if not version or (batch_id + 1) % compact_every == 0:
            state_df = state_df.unionByName(states.read()) if version else state_df
            states.replace(latest_per_key(state_df, [REPOSITORY], ["turn"]), properties)
        else:
            states.append(checkpoint(state_df), properties=properties)
        if not summary.exists():
            latest_exprs = ", ".join(
                f"max_by({column}, turn) AS {column}" for column in aggs
            )
            query = f"SELECT {REPOSITORY}, {latest_exprs} FROM {states.name} GROUP BY {REPOSITORY}"
            define_view(spark, summary.name, query)

    released_at = F.when(rule.matches(), F.col("mergedAt")).alias("released_at")
    events_df = merges.select(pr.repository(), "id", "mergedAt", released_at)
    run_available(events_df, process_batch, states, checkpoint_folder)
    return summary


def _drop_released_merges(events: DataFrame) -> DataFrame:
    """Return unreleased merges, plus a latest-release row (null `mergedAt`) per repository."""
    releases_df = checkpoint(
        events.groupBy(REPOSITORY).agg(F.max("released_at").alias("released_at"))
    )
    unreleased_df = (
        lookup_join(
            events.drop("released_at").dropna(subset="mergedAt"),
            releases_df,
            [REPOSITORY],
        )
        .filter(
            F.col("released_at").isNull() | (F.col("mergedAt") > F.col("released_at"))
        )
        .drop("released_at")
        .distinct()
    )
    return union_all(unreleased_df, releases_df).withColumn(
        KEY_HASH, key_hash(REPOSITORY)
    )
