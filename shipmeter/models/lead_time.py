"""Predict a pull request's lead time from features available when it is opened.

ln(1 + hours) is modelled as the global median plus additive effects for the change type, repository
and author. Repository and author have too high a cardinality for a regression's coefficient vector,
so effects are fitted with aggregations and applied with joins.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import pairwise
from math import log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import SECONDS_PER_HOUR
from shipmeter.functions.pull_request import DEFAULT_RULE
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.periods import Moment, to_instant
from shipmeter.session import checkpoint

log = logging.getLogger(__name__)

# Pseudo-count of zero-residual rows that shrinks each effect towards zero, regularising rare levels.
PRIOR_ROWS = 5

# Residuals are clipped to this magnitude to limit the impact of outliers such as commits dated 1970.
MAX_RESIDUAL = 2.0


def _factor_columns() -> dict[str, Column]:
    """Return the categorical factors in fitting order. Size buckets are about 28% wide."""
    size_bucket = F.floor(4 * F.log1p(F.greatest(pr.changed_lines(), F.lit(0))))
    return {
        "kind": F.concat_ws(
            " ", size_bucket, DEFAULT_RULE.on_trunk(), DEFAULT_RULE.matches()
        ),
        "repository_name": F.col("repository.nameWithOwner"),
        "login": F.coalesce("author.login", F.lit("")),
    }


@dataclass(frozen=True)
class LeadTimeModel:
    """Additive model holding the median lead time in hours and one effects table per factor."""

    median_hours: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, pull_requests: DataFrame) -> LeadTimeModel:
        """Fit the factors sequentially, each on the residuals of the previous ones."""
        factors = _factor_columns()
        train_df = checkpoint(
            pull_requests.withColumns(factors).select(
                *factors, pr.lead_seconds().alias("seconds")
            )
        )
        median_hours = _median_seconds(train_df) / SECONDS_PER_HOUR
        train_df = train_df.withColumn("estimate", F.lit(log1p(median_hours)))

        residual = F.log1p(F.col("seconds") / SECONDS_PER_HOUR) - F.col("estimate")
        clipped_residual = F.greatest(
            F.least(residual, F.lit(MAX_RESIDUAL)), F.lit(-MAX_RESIDUAL)
        )
        effect = (F.sum(clipped_residual) / (F.count("*") + PRIOR_ROWS)).alias("effect")
        effects: dict[str, DataFrame] = {}
        for previous_factor, factor in pairwise([None, *factors]):
            if previous_factor:
                train_df = _add_effects(
                    train_df, previous_factor, effects[previous_factor]
                )
            effects[factor] = checkpoint(train_df.groupBy(factor).agg(effect))
        return cls(median_hours, effects)

    def predict(self, pull_requests: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Return `keep_cols` and `predicted_hours` for each pull request."""
        baseline = F.lit(log1p(self.median_hours)).alias("estimate")
        df = pull_requests.withColumns(_factor_columns()).select(
            *keep_cols, *self.effects, baseline
        )
        for factor, effects in self.effects.items():
            df = _add_effects(df, factor, effects)
        hours = F.greatest(F.expm1("estimate"), F.lit(0.0))
        return df.withColumn("predicted_hours", hours).drop("estimate")


def _median_seconds(df: DataFrame) -> float:
    single_group_df = df.withColumn("all", F.lit(True))
    stats = Stats("rows", {"median": 0.5})
    global_stats = group_stats(
        single_group_df, ["all"], "seconds", stats, reread=True
    ).first()
    return global_stats["median"] if global_stats else 0.0


def _add_effects(df: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    """Add a factor's effects to each row's `estimate`. Unseen levels contribute zero."""
    joined = lookup_join(df, effects, [factor], "left")
    estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    return checkpoint(joined.withColumn("estimate", estimate).drop(factor, "effect"))


@dataclass(frozen=True)
class Backtest:
    """Predictions, with the mean absolute error in ln(1 + hours) of the model and median baseline."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def predict_lead_time(pull_requests: DataFrame, cutoff: Moment) -> Backtest:
    """Learn from people's pull requests merged before `cut`, and predict those merged since."""
    valid_df = pull_requests.filter(
        pr.is_human() & (F.col("firstCommittedAt") <= F.col("mergedAt"))
    )
    is_train = F.col("mergedAt") < F.lit(to_instant(cutoff))
    model = LeadTimeModel.fit(valid_df.filter(is_train))
    actual_hours = (pr.lead_seconds() / SECONDS_PER_HOUR).alias("actual_hours")
    predictions = model.predict(valid_df.filter(~is_train), "id", actual_hours)

    def log_mae(hours: Column) -> Column:
        return F.avg(F.abs(F.log1p(hours) - F.log1p("actual_hours")))

    errors = predictions.agg(
        log_mae(F.col("predicted_hours")), log_mae(F.lit(model.median_hours))
    )
    result = Backtest(predictions, *errors.first())
    log.info(
        "lead-time error %s; %s for the median", result.error, result.baseline_error
    )
    return result
