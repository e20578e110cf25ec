"""Stage a rebuild of the fact table, validate it, and promote it to the live table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shipmeter.errors import LoadError
from shipmeter.functions import pull_request as pr
from shipmeter.periods import Period
from shipmeter.sources.fact_table import FactTable

log = logging.getLogger(__name__)

# Maximum fraction of live pull requests that a promotion may drop, unless the caller overrides it.
MAX_LOST_SHARE = 0.05

_OBSERVED = "shipmeter.rebuild.observed"


@dataclass(frozen=True)
class RebuildReport:
    """Row counts of the staging and live tables, and the metrics `observed` during staging."""

    staged_rows: int
    live_rows: int
    observed: Mapping[str, Any] = field(default_factory=dict, compare=False)


@dataclass(frozen=True)
class PromotionReport:
    """The outcome of a promotion and the distinct id counts in its range before it ran."""

    outcome: Literal["promoted", "forced", "refused"]
    live_ids: int
    staged_ids: int
    lost_ids: int
    lost_share: float


def stage_rebuild(df: DataFrame, table: FactTable) -> None:
    """Drop and recreate the staging table of `table` from `df`, collecting metrics on write."""
    staging = table.staging()
    observation = Observation()
    metrics = (
        F.count("*").alias("rows"),
        F.min(pr.merge_day()).cast("string").alias("first_day"),
        F.max(pr.merge_day()).cast("string").alias("last_day"),
        F.count_if(F.col("author.typename").isNull()).alias("without_author"),
        F.count_if(F.col("firstCommittedAt").isNull()).alias("without_commit"),
    )
    staging.drop()
    staging.replace(df.observe(observation, *metrics))
    staging.set_property(
        _OBSERVED, {"at": staging.version().bookmark, "metrics": observation.get}
    )


def inspect_rebuild(table: FactTable) -> RebuildReport:
    """Return row counts and metrics to review before promotion.

    The staging table is scanned only if it changed after it was built.
    """
    staging = _get_staging_table(table)
    metadata = staging.get_property(_OBSERVED)
    metrics = (
        metadata["metrics"]
        if metadata and staging.days_changed_since(metadata["at"]) == set()
        else {}
    )
    staged_count = metrics["rows"] if metrics else staging.read().count()
    report = RebuildReport(
        staged_count, table.read().count() if table.exists() else 0, metrics
    )
    log.info("rebuild of %s: %s", table.name, report)
    return report


def promote_rebuild(
    table: FactTable,
    period: Period | None = None,
    max_lost_share: float | None = None,
    force: bool = False,
) -> PromotionReport:
    """Atomically replace the live rows in `period` (all rows by default) with the staged rows.

    If `max_lost_share` is given and more than that fraction of the range's live ids is missing from
    staging, the promotion is refused unless `force` is set. The staging table is not modified, so
    the promotion can be repeated. Use `undo_promotion` to roll it back.
    """
    tagged_ids = (
        _get_staging_table(table)
        .between(period)
        .select("id", F.lit(True).alias("staged"))
    )
    if table.exists():
        tagged_ids = tagged_ids.union(table.between(period).select("id", F.lit(False)))
    presence_flags = F.bool_or(~F.col("staged")).alias("live"), F.bool_or(
        "staged"
    ).alias("staged")
    presence_by_id = tagged_ids.dropna(subset="id").groupBy("id").agg(*presence_flags)
    is_lost = F.col("live") & ~F.col("staged")
    live_count, staged_count, lost_count = presence_by_id.agg(
        *map(F.count_if, ("live", "staged", is_lost))
    ).first()

    lost_share = lost_count / live_count if live_count else 0.0
    exceeds_threshold = max_lost_share is not None and lost_share > max_lost_share
    outcome = "forced" if force else "refused" if exceeds_threshold else "promoted"
    report = PromotionReport(outcome, live_count, staged_count, lost_count, lost_share)
    log.info("promotion into %s: %s", table.name, report)
    if outcome != "refused":
        table.promote(period, force)
    return report


def undo_promotion(table: FactTable) -> bool:
    """Roll back the last promotion, even from another session. Return False if there is none."""
    rolled_back = table.undo_promotion()
    log.info(
        "%s: %s",
        table.name,
        "the last promotion is undone" if rolled_back else "nothing to undo",
    )
    return rolled_back


def _get_staging_table(table: FactTable) -> FactTable:
    staging = table.staging()
    if not staging.exists():
        raise LoadError(f"there is no rebuild in {staging.name}")
    return staging
