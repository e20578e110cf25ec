"""Cluster repositories by pull request activity so their metrics can be compared among peers."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import MICROS_PER_SECOND, SECONDS_PER_HOUR
from shipmeter.schemas import REPOSITORY
from shipmeter.session import checkpoint

FEATURES = ("volume", "bot_share", "change_size", "time_open")


def build_repository_profiles(
    pull_requests: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Compute `FEATURES` for each repository with at least `min_rows` pull requests.

    All features except `bot_share` are log-scaled.
    """

    def mean_log(value: Column) -> Column:
        return F.avg(F.log1p(F.greatest(value, F.lit(0))))

    micros_open = F.unix_micros("mergedAt") - F.unix_micros("createdAt")
    return (
        pull_requests.groupBy(pr.repository())
        .agg(
            F.count("*").alias("pr_count"),
            F.log(F.count("*")).alias("volume"),
            (F.count_if(pr.is_bot()) / F.count("*")).alias("bot_share"),
            mean_log(pr.changed_lines()).alias("change_size"),
            mean_log(micros_open / (MICROS_PER_SECOND * SECONDS_PER_HOUR)).alias(
                "time_open"
            ),
        )
        .filter(F.col("pr_count") >= min_rows)
    )


def cluster_repositories(
    pull_requests: DataFrame, clusters: int = 5, min_rows: int = 10, seed: int = 1
) -> DataFrame:
    """Assign each repository a `cluster_id` by running k-means on the standardised profiles."""
    profiles = checkpoint(build_repository_profiles(pull_requests, min_rows))
    if profiles.select(*FEATURES).distinct().count() < 2:
        return profiles.select(REPOSITORY, "pr_count", F.lit(0).alias("cluster_id"))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(k=clusters, seed=seed, predictionCol="cluster_id"),
    ]
    clustered = Pipeline(stages=stages).fit(profiles).transform(profiles)
    return clustered.select(REPOSITORY, "pr_count", "cluster_id")
