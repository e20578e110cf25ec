"""Forecast each team's weekly release count."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.pull_requests import filter_releases
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.schemas import TEAM
from shipmeter.session import checkpoint

HALF_LIFE_WEEKS = 8


def forecast_team_deploys(
    pull_requests: DataFrame,
    owners: DataFrame,
    first_week: date,
    weeks: int = 4,
    rule: ReleaseRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each team's forecast and actual release counts for `weeks` weeks from `first_week`.

    The forecast uses earlier weeks only. It is based on the exponentially weighted mean of
    ln(1 + count) over all weeks since the team's first release, which dampens spikes. Weeks without
    a release add nothing to the sum; their weights are included via the geometric series formula.
    """
    week = F.floor(F.datediff(pr.merge_day(), F.lit(first_week)) / 7).cast("int")
    releases = filter_releases(pull_requests, rule).select(
        pr.repository(), week.alias("week")
    )
    weekly_counts = checkpoint(
        attribute_to_teams(releases, owners).groupBy(TEAM, "week").count()
    )

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    age = -1 - F.col("week")
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    level = F.sum(F.pow(decay, age) * F.log1p("count")) / total_weight
    forecasts = (
        weekly_counts.filter(age >= 0)
        .groupBy(TEAM)
        .agg(F.expm1(level).alias("forecast_count"))
        .withColumn("week", F.explode(F.lit(list(range(weeks)))))
    )
    return forecasts.join(weekly_counts, [TEAM, "week"], "left").select(
        TEAM,
        F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
        F.coalesce("count", F.lit(0)).alias("actual_count"),
        "forecast_count",
    )
