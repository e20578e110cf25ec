"""Tests that evaluate the models on held-out data and time series with known change points."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shipmeter.models import peer_groups
from shipmeter.models.forecast import forecast_team_deploys
from shipmeter.models.lead_time import predict_lead_time
from shipmeter.models.missed_releases import score_missed_releases
from shipmeter.models.trends import lead_time_change_points
from shipmeter.periods import to_instant
from shipmeter.plans.defaults import FIRST_FORECAST_WEEK, TRAINING_CUTOFF
from shipmeter.plans.snapshot import Snapshot
from tests.builders import facts, make_df, pull_request, collect_rows


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Snapshot(spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd(spark, awkward):
    return Snapshot(spark, awkward)


def modify_rows_since(pull_requests, cutoff, **overrides):
    """Override the given columns in rows merged at or after `cutoff`."""
    since_cutoff = F.col("mergedAt") >= F.lit(to_instant(cutoff))
    return pull_requests.withColumns(
        {
            name: F.when(since_cutoff, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def test_lead_time_predictions_beat_median_baseline(sample):
    backtest = predict_lead_time(sample.pull_requests, TRAINING_CUTOFF)
    actual, predicted = np.log1p(
        collect_rows(backtest.predictions, "actual_hours", "predicted_hours")
    ).T
    assert backtest.error == pytest.approx(np.abs(actual - predicted).mean())
    assert backtest.error < 0.8 * backtest.baseline_error


def test_lead_time_predictions_have_no_data_leakage(odd):
    expected_df = predict_lead_time(odd.pull_requests, TRAINING_CUTOFF).predictions
    offset = F.expr("INTERVAL 9000 HOURS")
    committed_at = F.col("firstCommittedAt")
    modified_df = modify_rows_since(
        odd.pull_requests,
        TRAINING_CUTOFF,
        firstCommittedAt=F.when(
            committed_at <= F.col("mergedAt"), committed_at - offset
        ),
        mergedAt=F.col("mergedAt") + offset,
        reviews=F.lit(None),
    )
    predicted = values(
        predict_lead_time(modified_df, TRAINING_CUTOFF).predictions, "predicted_hours"
    )
    assert predicted == pytest.approx(values(expected_df, "predicted_hours"))
    assert 0 <= min(predicted) <= max(predicted) < np.inf


def test_releases_outscore_other_merges_even_after_job_with_observation(spark, sample):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    result = score_missed_releases(sample.pull_requests, TRAINING_CUTOFF)
    release_scores, non_release_scores = (
        np.array(
            values(result.scores.where(F.col("is_release") == label), "release_score")
        )
        for label in (True, False)
    )
    auc = (np.sign(release_scores[:, None] - non_release_scores).mean() + 1) / 2
    assert result.pairs_ranked_rightly == pytest.approx(auc)
    assert auc > 0.9


def test_release_scores_ignore_titles_and_labels(odd):
    original_result = score_missed_releases(odd.pull_requests, TRAINING_CUTOFF)
    masked_df = modify_rows_since(
        odd.pull_requests, TRAINING_CUTOFF, title=F.lit("?"), labelNames=F.lit(None)
    )
    masked_result = score_missed_releases(masked_df, TRAINING_CUTOFF)
    scores = values(masked_result.scores, "release_score")
    assert scores == pytest.approx(values(original_result.scores, "release_score"))
    assert 0 <= min(scores) < max(scores) <= 1
    assert masked_result.pairs_ranked_rightly is None


def test_models_predict_zero_without_training_data(spark):
    recent_df = facts(spark, pull_request("a", "2024-11-02", "2024-11-01"))
    assert collect_rows(predict_lead_time(recent_df, TRAINING_CUTOFF).predictions) == [
        ("a", 24, 0)
    ]
    assert collect_rows(score_missed_releases(recent_df, TRAINING_CUTOFF).scores) == [
        ("a", False, 0)
    ]


def test_forecast_beats_naive_last_week_baseline(spark, data_dir):
    snapshot = Snapshot(spark, data_dir / "sf0.1")
    previous_week = FIRST_FORECAST_WEEK - timedelta(weeks=1)
    previous_df = forecast_team_deploys(
        snapshot.pull_requests, snapshot.owners, previous_week, weeks=1
    )
    previous_counts = dict(collect_rows(previous_df, "teamName", "actual_count"))
    result = collect_rows(
        forecast_team_deploys(
            snapshot.pull_requests, snapshot.owners, FIRST_FORECAST_WEEK
        )
    )
    actual, forecast, naive = np.log1p(
        [(*row[2:], previous_counts.get(row[0], 0)) for row in result]
    ).T
    assert np.square(forecast - actual).sum() < 0.75 * np.square(naive - actual).sum()


def make_weekly_merges(repo, lead_times, release_counts):
    """Yield one merged pull request per weekday from weekly lead times and release counts."""
    rng = np.random.default_rng(7)
    for week, (median_hours, release_count) in enumerate(
        zip(lead_times, release_counts, strict=True)
    ):
        for day in range(5):
            merged_at = to_instant("2024-01-01") + timedelta(weeks=week, days=day)
            committed_at = merged_at - timedelta(
                hours=median_hours * rng.lognormal(0, 0.3)
            )
            title = "Release 1" if day < release_count else "Change"
            yield pull_request(
                "pr", merged_at, committed_at, f"acme/{repo}", title=title
            )


def make_owners_df(spark, *names):
    pairs = [(name, f"acme/{name}") for name in names]
    return make_df(spark, pairs, "teamName string, repositoryNameWithOwner string")


def test_forecast_uses_only_historical_data(spark):
    rows = [
        *make_weekly_merges("steady", [9] * 6, [2, 2, 2, 2, 5, 0]),
        *make_weekly_merges("newcomer", [9] * 6, [0, 0, 0, 0, 3, 3]),
    ]
    owners_df = make_owners_df(spark, "steady", "newcomer")
    assert collect_rows(
        forecast_team_deploys(facts(spark, *rows), owners_df, date(2024, 1, 29), 2)
    ) == [
        ("steady", date(2024, 1, 29), 5, pytest.approx(2)),
        ("steady", date(2024, 2, 5), 0, pytest.approx(2)),
    ]


def test_change_points_detect_sustained_shifts_and_ignore_spikes_and_import_gaps(spark):
    rows = [
        *make_weekly_merges("twice", [20] * 10 + [80] * 20 + [20] * 10, [2] * 40),
        *make_weekly_merges("ships", [20] * 40, [1] * 26 + [4] * 14),
        *make_weekly_merges("spiky", [20] * 25 + [900] + [20] * 14, [3] * 40),
    ]
    imported_rows = [
        row for row in rows if not 14 <= row["mergedAt"].isocalendar().week <= 21
    ]
    owners_df = make_owners_df(spark, "twice", "ships", "spiky")
    change_points_df = lead_time_change_points(facts(spark, *imported_rows), owners_df)
    approx_20 = pytest.approx(20, rel=0.2)
    approx_80 = pytest.approx(80, rel=0.2)
    assert collect_rows(change_points_df.drop("score")) == [
        ("ships", "deploys_per_week", date(2024, 7, 1), 1, 4, 18, 14),
        ("twice", "lead_time_hours", date(2024, 3, 11), approx_20, approx_80, 10, 12),
        ("twice", "lead_time_hours", date(2024, 7, 29), approx_80, approx_20, 12, 10),
    ]


def test_peer_groups_explain_much_of_the_variance(sample):
    clusters_df = peer_groups.cluster_repositories(sample.pull_requests).drop(
        "pr_count"
    )
    profiles_df = peer_groups.build_repository_profiles(sample.pull_requests)
    pdf = profiles_df.join(clusters_df, "repositoryNameWithOwner").toPandas()
    features = pdf[list(peer_groups.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(pdf.cluster_id).transform("mean")
    assert set(pdf.cluster_id) == set(range(5))
    assert pdf.pr_count.min() >= 10
    assert (
        np.square(residuals.to_numpy()).sum()
        < 0.55 * np.square(standardized.to_numpy()).sum()
    )


def test_similar_repositories_share_a_cluster(spark):
    profiles = {
        "bots": {"author": {"login": "tidy", "typename": "Bot"}},
        "huge": {"additions": 9_000_000_000, "author": None},
        "odd clocks": {"createdAt": to_instant("2025-01-01"), "additions": -5},
        "slow": {"createdAt": to_instant("2023-01-01")},
    }
    rows = [
        pull_request("pr", "2024-01-01", repo=f"{profile}/{i}", **fields)
        for profile, fields in profiles.items()
        for i, pr_count in enumerate([9, 10, 10, 10])
        for _ in range(pr_count)
    ]
    result = collect_rows(
        peer_groups.cluster_repositories(facts(spark, *rows), clusters=4)
    )
    assignments = {(name.split("/")[0], cluster) for name, _, cluster in result}
    assert len(result) == 12
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]


def test_single_repository_forms_one_cluster(spark):
    df = facts(spark, *[pull_request("a", "2024-01-01")] * 10)
    assert collect_rows(peer_groups.cluster_repositories(df)) == [("acme/api", 10, 0)]
