"""Detect deploys that the release rule misses, using a classifier trained on other features."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import seconds_between
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.periods import Moment, to_instant
from shipmeter.session import checkpoint, scratch_folder

log = logging.getLogger(__name__)

# Dimension of the hashed feature vector, which keeps the model size independent of the data.
HASHED_FEATURES = 1 << 14


@dataclass(frozen=True)
class ReleaseScores:
    """Release scores and their ROC AUC (fraction of release/non-release pairs ranked correctly)."""

    scores: DataFrame
    pairs_ranked_rightly: float | None


def _feature_columns() -> dict[str, Column]:
    """Return a merge's categorical features, excluding the title and labels that the rule uses."""

    def log2_bucket(value: Column) -> Column:
        return F.floor(F.log2(1 + F.greatest(value, F.lit(0))))

    features = {
        "branch_family": F.regexp_extract("headRefName", r"^\p{L}*", 0),
        "account": F.when(pr.is_bot(), F.col("author.login")).otherwise(
            F.col("author.typename")
        ),
        "size": log2_bucket(pr.changed_lines()),
        "time_open": log2_bucket(seconds_between("createdAt", "mergedAt")),
        "review_count": log2_bucket(F.col("reviews.totalCount")),
    }
    return {name: feature.cast("string") for name, feature in features.items()}


def score_missed_releases(
    pull_requests: DataFrame, cutoff: Moment, rule: ReleaseRule = DEFAULT_RULE
) -> ReleaseScores:
    """Score trunk merges since `cutoff` with a logistic regression trained on earlier ones.

    A high `release_score` on a non-release row indicates a deploy missing from the marts. If the
    training data has only one class, no model is fitted and all scores are equal.
    """
    features = _feature_columns()
    merges = (
        pull_requests.filter(rule.on_trunk())
        .withColumns({**features, "is_release": rule.matches()})
        .withColumn("label", F.col("is_release").cast("double"))
        .select("id", "mergedAt", "is_release", "label", *features)
    )
    is_train = F.col("mergedAt") < F.lit(to_instant(cutoff))
    # Aggregate identical examples into one weighted row to keep training time nearly constant.
    train_df = checkpoint(merges.filter(is_train).groupBy("label", *features).count())
    test_df = merges.filter(~is_train)

    release_share = _release_share(train_df, F.col("count"))
    if 0 < release_share < 1:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        )
        lr = LogisticRegression(weightCol="count", regParam=0.01, maxIter=25, tol=1e-4)
        model = _strip_training_summary(
            lr.fit(hasher.transform(train_df)), train_df.sparkSession
        )
        test_df = model.transform(hasher.transform(test_df))
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit(release_share)
    scores = checkpoint(
        test_df.select("id", "is_release", score.alias("release_score"), "label")
    )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="release_score", numBins=0
    )
    has_both_classes = 0 < _release_share(scores, F.lit(1)) < 1
    roc_auc = evaluator.evaluate(scores) if has_both_classes else None
    log.info("share of pairs ranked rightly: %s", roc_auc)
    return ReleaseScores(scores.drop("label"), roc_auc)


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which is not serialisable once it has observed a job.
    """
    with scratch_folder(spark, "model") as temp_dir:
        model.write().session(spark).save(f"{temp_dir}/saved")
        return LogisticRegressionModel.read().session(spark).load(f"{temp_dir}/saved")


def _release_share(merges: DataFrame, weight: Column) -> float:
    return merges.agg(F.sum(weight * F.col("label")) / F.sum(weight)).first()[0] or 0.0
