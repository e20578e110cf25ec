"""Plans that run maintenance operations on a copy of a snapshot's fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.ingest import changes, promotion, renames
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import deduplicate, union_all
from shipmeter.periods import Period
from shipmeter.plans import defaults
from shipmeter.plans.snapshot import Sandbox
from shipmeter.schemas import PULL_REQUEST_COLUMNS, REPOSITORY
from shipmeter.session import checkpoint
from shipmeter.sources.change_feed import changed_pull_requests
from shipmeter.sources.fact_table import Grain


def delete_merge_range(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.DELETE_PERIOD,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Delete the pull requests merged in `period` and return the table."""
    table = Sandbox(spark, folder).fact_table(grain)
    table.delete_range(period)
    return table.read()


def replace_merge_range(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.REPLACE_PERIOD,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Overwrite `period` with the staged rows for that period and return the table."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    table.replace_range(sandbox.read("pull_requests_reindex"), period)
    return table.read()


def reload_change_feed(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.REPLACE_PERIOD,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Reload a period, and tell from the table's log alone which pull requests that changed."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    previous_version = table.version().number
    table.replace_range(sandbox.read("pull_requests_reindex"), period)
    return changed_pull_requests(table, previous_version)


def apply_changes_exactly_once(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.REPLACE_PERIOD,
    deleted: Period = defaults.WITHDRAWAL_PERIOD,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Apply two loads, a delete and a reload, submitting two of them twice; return the table."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    load = changes.Load(sandbox.read("pr_load_lines"))
    reload = changes.Reload(sandbox.read("pull_requests_reindex"), period)
    changes_by_id = {"a": load, "b": changes.Delete(deleted), "c": reload, "d": load}
    for change_id in ("a", "b", "a", "c", "d", "b"):
        changes.apply_change(change_id, changes_by_id[change_id], table)
    return table.read()


def guard_and_undo_promotion(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.RELOAD_PERIOD,
    max_lost_share: float = promotion.MAX_LOST_SHARE,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Try to promote `period` and then the full table, force the full promotion, and roll it back.

    Return each step's outcome, with the live row and review counts per repository after that step.
    """
    sandbox = Sandbox(spark, folder)
    live_table = sandbox.fact_table(grain)
    staged_df = sandbox.fact_table(grain, live_table.staging().short_name).read()
    repos_df = checkpoint(
        sandbox.pull_requests.union(staged_df).select(pr.repository()).distinct()
    )

    def summarise_step(step: int, outcome: str, lost_share: float | None) -> DataFrame:
        live_df = live_table.read().select(
            pr.repository(), "reviews.totalCount", F.lit(True).alias("live")
        )
        grouped = union_all(live_df, repos_df).groupBy(
            F.lit(step).alias("step"), REPOSITORY
        )
        return checkpoint(
            grouped.agg(
                F.lit(outcome).alias("outcome"),
                F.lit(lost_share).cast("double").alias("lost_share"),
                F.count("live").alias("row_count"),
                F.coalesce(F.sum("totalCount"), F.lit(0)).alias("review_count"),
            )
        )

    summaries = []
    for step, (step_period, force) in enumerate(
        [(period, False), (None, False), (None, True)], 1
    ):
        report = promotion.promote_rebuild(
            live_table, step_period, max_lost_share, force
        )
        summaries.append(summarise_step(step, report.outcome, report.lost_share))
    promotion.undo_promotion(live_table)
    return union_all(*summaries, summarise_step(len(summaries) + 1, "undone", None))


def upsert_pull_requests(
    spark: SparkSession, folder: str, grain: Grain = defaults.GRAIN
) -> DataFrame:
    """Upsert the staged rows by `id` and return the table with each row's `action`."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    actions_df = table.merge_by_id(sandbox.read("pull_requests_reindex"))
    affected_partitions = table.partitions_of(actions_df)
    affected_df = lookup_join(
        table.read_partitions(affected_partitions),
        actions_df.drop("mergedAt"),
        ["id"],
        "left",
    )
    df = union_all(
        affected_df, table.read_partitions(table.partitions() - affected_partitions)
    )
    return df.fillna("kept", "action").select(*PULL_REQUEST_COLUMNS, "action")


def apply_repository_renames(
    spark: SparkSession, folder: str, grain: Grain = defaults.GRAIN
) -> DataFrame:
    """Update repository names to match the staged rows and return the table."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    renames.apply_repository_renames(table, sandbox.read("pull_requests_reindex"))
    return table.read()


def deduplicate_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table deduplicated by `id`, with copy and version counts per `id`."""
    sandbox = Sandbox(spark, folder)
    deduplicated_df = deduplicate(sandbox.pull_requests, ["id"], ["mergedAt"])
    return sandbox.table("deduplicated_pull_requests", deduplicated_df).read()
