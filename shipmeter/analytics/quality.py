"""Fact table quality checks for missing data, duplicates, filtered rows and staged changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import add_days
from shipmeter.operators.calendars import (
    date_spine,
    order_by_date,
    enumerate_distinct_values,
)
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.pull_requests import (
    filter_merged_between,
    with_lead_time,
    with_merge_date,
)
from shipmeter.operators.trailing import DATE
from shipmeter.operators.versions import union_all
from shipmeter.periods import Period
from shipmeter.schemas import PULL_REQUEST_COLUMNS, REPOSITORY
from shipmeter.session import checkpoint
from shipmeter.sources.pages import LIST_LIMITS


def organisation_merges_between(
    pull_requests: DataFrame, period: Period, organisation: str
) -> DataFrame:
    """Return an organisation's merges in a period, with the dates and lead times the marts use."""
    merges = with_merge_date(filter_merged_between(pull_requests, period, organisation))
    merges = with_lead_time(merges, "second", "process_time")
    merges = with_lead_time(merges, "hour", "process_time_hour")
    return merges.select(
        "id",
        pr.repository(),
        "mergedAt",
        "merged_at_trunc",
        "process_time",
        "process_time_hour",
    )


def pull_request_quality_report(pull_requests: DataFrame) -> DataFrame:
    """Count the rows per repository that distort the metrics or are silently excluded from them."""
    committed_at = F.col("firstCommittedAt")
    return pull_requests.groupBy(pr.repository()).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("id")).alias("repeated_rows"),
        F.count_if(F.col("author.typename").isNull()).alias("no_author_type"),
        F.count_if(committed_at.isNull()).alias("no_first_commit"),
        F.count_if(committed_at > F.col("mergedAt")).alias("negative_lead_time"),
        F.count_if(committed_at < add_days("mergedAt", -365)).alias(
            "lead_time_over_year"
        ),
        F.count_if(F.array_size("labelNames") >= LIST_LIMITS["labels"]).alias(
            "labels_at_limit"
        ),
    )


def bot_share_by_repository(pull_requests: DataFrame) -> DataFrame:
    """Return each repository's monthly share of bot pull requests and its most active bot."""
    bot = F.when(pr.is_bot(), F.col("author.login")).alias("bot")
    per_bot = pull_requests.groupBy(pr.repository(), pr.merge_period("month"), bot).agg(
        F.count("*").alias("rows"),
        F.count_if(pr.is_human()).alias("humans"),
        F.count_if(pr.is_bot()).alias("bots"),
    )
    top_bot = F.min(F.when(F.col("bot").isNotNull(), F.struct(-F.col("bots"), "bot")))
    return per_bot.groupBy(REPOSITORY, "month_start").agg(
        F.sum("humans").alias("human_count"),
        F.sum("bots").alias("bot_count"),
        (F.sum("rows") - F.sum("humans") - F.sum("bots")).alias("unknown_count"),
        (F.sum("bots") / F.sum("rows")).alias("bot_share"),
        top_bot["bot"].alias("top_bot"),
    )


def daily_merge_calendar(pull_requests: DataFrame) -> DataFrame:
    """Return daily counts from the first merge to the last, in date order, with gaps marked."""
    daily_counts = checkpoint(
        pull_requests.groupBy(pr.merge_day().alias(DATE)).agg(
            F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
        )
    )
    gaps = enumerate_distinct_values(daily_counts, DATE).select(
        F.date_add(DATE, 1).alias("start_day"),
        F.date_sub("next", 1).alias("end_day"),
        F.date_add(DATE, 1).alias("gap_start"),
        (F.datediff("next", DATE) - 1).cast("long").alias("gap_days"),
    )
    return order_by_date(
        union_all(daily_counts, date_spine(gaps)).fillna(0), descending=False
    )


def reindex_diff(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Report, per id, what promoting `staged` would add, remove or change within its time range.

    A column counts as changed if its set of values for that id differs between `live` and `staged`.
    """
    start, end = (staged.agg(agg_fn("mergedAt")).scalar() for agg_fn in (F.min, F.max))
    combined = union_all(
        live.filter(F.col("mergedAt").between(start, end)).withColumn(
            "is_live", F.lit(True)
        ),
        staged.withColumn("is_live", F.lit(False)),
    )
    versions = checkpoint(
        combined.groupBy(*PULL_REQUEST_COLUMNS).agg(
            F.count_if("is_live").alias("live"),
            F.count_if(~F.col("is_live")).alias("staged"),
        )
    )
    per_id = checkpoint(
        versions.groupBy("id").agg(
            F.sum("live").alias("live_rows"),
            F.sum("staged").alias("staged_rows"),
            F.bool_or(F.least("live", "staged") == 0).alias("has_unmatched_version"),
        )
    )
    candidate_ids = per_id.filter(
        "has_unmatched_version AND live_rows > 0 AND staged_rows > 0"
    ).select("id")
    changes = _changed_columns(
        lookup_join(versions, candidate_ids, ["id"], "left_semi")
    )
    status = (
        F.when(F.col("staged_rows") == 0, "only_live")
        .when(F.col("live_rows") == 0, "only_staged")
        .when(F.col("changed").isNotNull(), "changed")
        .otherwise("same")
    )
    return per_id.join(changes, "id", "left").select(
        "id",
        status.alias("status"),
        "live_rows",
        "staged_rows",
        F.coalesce("changed", F.array()).alias("changed_columns"),
    )


def _changed_columns(versions: DataFrame) -> DataFrame:
    """List each id's columns with a live-only or staged-only value, using grouping sets."""
    columns = [name for name in PULL_REQUEST_COLUMNS if name != "id"]
    grouping_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    is_unmatched = F.least(F.sum("live"), F.sum("staged")) == 0
    changed_in_schema_order = F.array_intersect(F.lit(columns), F.collect_set("column"))
    return (
        versions.groupingSets([["id", name] for name in columns], "id", *columns)
        .agg(grouping_column.alias("column"), is_unmatched.alias("one_sided"))
        .filter("one_sided")
        .groupBy("id")
        .agg(changed_in_schema_order.alias("changed"))
    )
