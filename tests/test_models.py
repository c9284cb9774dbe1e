"""Tests for the ML models: holdout accuracy and absence of data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import parse_ts, collect_multiset, create_df, select, collect_tuples
from weirline import schemas
from weirline.models.daily import estimate_missing_rain, forecast_levels
from weirline.models.faults import score_faults
from weirline.models.rhythms import cluster_stations
from weirline.models.similarity import similar_stations
from weirline.plans import models
from weirline.sources.tables import ParquetTableSource

SPLIT_DATE = date(2024, 2, 15)


def overwrite_from_date(df, start_date, **overrides):
    on_or_after_start = F.col("observed_at").cast("date") >= start_date
    return df.withColumns(
        {
            name: F.when(on_or_after_start, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_forecast_covers_every_test_day(spark, data_dir):
    actual = collect_tuples(models.level_forecast(spark, data_dir))
    expected = select(
        data_dir,
        f"""
        SELECT station_name, d.observed_date, d.median_level_m, p.median_level_m
        FROM station_days d JOIN station_days p USING (station_name)
        WHERE p.observed_date = d.observed_date - 1 AND d.observed_date >= '{SPLIT_DATE}'
        """,
    )
    assert [row[:4] for row in sorted(actual)] == [
        (*row[:2], *map(pytest.approx, row[2:])) for row in sorted(expected)
    ]
    assert all(math.isfinite(row[4]) for row in actual)


def test_forecast_beats_persistence_baseline_without_lookahead(spark, sample_dir):
    readings = ParquetTableSource(spark, sample_dir).readings
    forecasts = forecast_levels(readings, SPLIT_DATE)
    actual, previous, forecast = np.array(
        [row[2:] for row in collect_tuples(forecasts)]
    ).T
    errors = [
        np.minimum(np.abs(prediction - actual), 1).mean()
        for prediction in (forecast, previous)
    ]
    assert errors[0] < 0.85 * errors[1]

    perturbed_readings = overwrite_from_date(
        readings, SPLIT_DATE, level_m=F.col("level_m") + 0.3, rain_mm=F.lit(9.0)
    )
    first_day_forecasts = [
        collect_multiset(
            df.where(F.col("observed_date") == SPLIT_DATE), "station_name", "forecast_m"
        )
        for df in (
            forecasts,
            forecast_levels(perturbed_readings.repartition(5), SPLIT_DATE),
        )
    ]
    assert first_day_forecasts[0] == first_day_forecasts[1]


def test_rain_estimates_cover_gaps_and_test_days(spark, data_dir):
    actual = collect_tuples(models.rain_gap_estimates(spark, data_dir))
    expected = select(
        data_dir,
        "SELECT station_name, observed_date, rain_mm FROM station_days "
        f"WHERE rain_mm IS NULL OR observed_date >= '{SPLIT_DATE}'",
    )
    assert [row[:3] for row in sorted(actual)] == [
        (*row[:2], pytest.approx(row[2])) for row in sorted(expected)
    ]
    assert all(0 <= row[3] < math.inf for row in actual)


def test_rain_estimates_beat_mean_baseline_without_target_leakage(spark, sample_dir):
    readings = ParquetTableSource(spark, sample_dir).readings
    estimates = estimate_missing_rain(readings, SPLIT_DATE)
    actual, estimate = np.array(
        [row[2:] for row in collect_tuples(estimates.dropna())]
    ).T
    query = (
        f"SELECT avg(rain_mm) FROM station_days WHERE observed_date < '{SPLIT_DATE}'"
    )
    [(train_mean,)] = select(sample_dir, query)
    assert np.linalg.norm(estimate - actual) < 0.85 * np.linalg.norm(
        train_mean - actual
    )

    perturbed_estimates = estimate_missing_rain(
        overwrite_from_date(readings, SPLIT_DATE, rain_mm=F.lit(9.0)), SPLIT_DATE
    )
    assert collect_multiset(perturbed_estimates.drop("actual_mm")) == collect_multiset(
        estimates.drop("actual_mm")
    )


def test_fault_classifier_scores_every_test_review_with_a_matching_reading(
    spark, data_dir
):
    actual = collect_tuples(models.fault_classifier(spark, data_dir))
    query = "FROM reading_reviews SEMI JOIN merged USING (station_name, observed_at)"
    expected = select(data_dir, f"{query} WHERE observed_at >= '2024-02-10'")
    assert collect_multiset(row[:4] for row in actual) == collect_multiset(expected)
    assert all(0 <= row[4] <= 1 for row in actual)
    assert len({row[1:3] for row in actual}) == len(
        {(*row[1:3], row[4]) for row in actual}
    )


def test_fault_scores_have_high_auc_without_label_leakage(spark, sample_dir):
    tables = ParquetTableSource(spark, sample_dir)
    scores = score_faults(tables.reading_reviews, tables.readings, SPLIT_DATE)
    labelled = pd.DataFrame(collect_tuples(scores.dropna(), "faulty", "fault_score"))
    positive_scores, negative_scores = (
        labelled[1][labelled[0] == label].to_numpy() for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.9

    flipped_reviews = overwrite_from_date(
        tables.reading_reviews, SPLIT_DATE, faulty=~F.col("faulty")
    )
    rescored = score_faults(flipped_reviews, tables.readings, SPLIT_DATE)
    assert collect_multiset(rescored.drop("faulty")) == collect_multiset(
        scores.drop("faulty")
    )


def test_clustering_converges_and_profiles_match_reference(spark, data_dir):
    actual = sorted(collect_tuples(models.station_clusters(spark, data_dir)))
    names, profiles, clusters, distances = zip(*actual)
    expected = select(
        data_dir,
        """
        SELECT station_name, list(median_m ORDER BY quarter) AS profile
        FROM (
            SELECT station_name, hour(observed_at) // 6 AS quarter,
                round(median(level_m - median_level_m), 4) AS median_m
            FROM merged JOIN station_days USING (station_name, observed_date)
            GROUP BY ALL
        )
        GROUP BY station_name
        HAVING count(*) = 4
        """,
    )
    assert list(zip(names, profiles)) == sorted(expected)
    assert set(clusters) == {0, 1, 2, 3}
    profiles, clusters = np.array(profiles), np.array(clusters)
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (centroid_distances.argmin(axis=1) == clusters).all()
    np.testing.assert_allclose(distances, centroid_distances.min(axis=1), atol=1e-9)


def create_oscillating_readings(spark, amplitudes):
    rows = [
        (
            f"s{i}",
            parse_ts(f"2024-01-01 {hour:02d}:00"),
            float(amplitude * (hour == 0)),
            None,
        )
        for i, amplitude in enumerate(amplitudes)
        for hour in (0, 6, 12, 18)
    ]
    return create_df(spark, rows, schemas.READINGS)


@pytest.mark.parametrize("n_profiles", [1, 3, 5])
def test_cluster_count_is_min_of_distinct_profiles_and_k(spark, n_profiles):
    amplitudes = [0] * 200 + list(range(n_profiles))
    assignments = collect_multiset(
        cluster_stations(create_oscillating_readings(spark, amplitudes)),
        "profile",
        "cluster_id",
    )
    assert len(assignments) == n_profiles
    assert {cluster_id for _, cluster_id in assignments} == set(
        range(min(n_profiles, 4))
    )


def test_outliers_of_different_magnitudes_leave_no_cluster_empty(spark):
    amplitudes = [1e9, 1e4, *(i / 10_000 for i in range(3000))]
    assignments = cluster_stations(create_oscillating_readings(spark, amplitudes))
    assert set(collect_tuples(assignments, "cluster_id")) == {(0,), (1,), (2,), (3,)}


def test_models_handle_constant_readings(spark):
    rows = [
        ("a", parse_ts("2024-02-12") + timedelta(days=day), 1.0, 0.0)
        for day in range(5)
    ]
    readings = create_df(spark, rows, schemas.READINGS)
    assert (
        collect_tuples(forecast_levels(readings, SPLIT_DATE), "forecast_m")
        == [(1.0,)] * 2
    )
    assert (
        collect_tuples(estimate_missing_rain(readings, SPLIT_DATE), "estimate_mm")
        == [(0.0,)] * 2
    )
    reviews = [(i, *row[:2], i % 2 == 0) for i, row in enumerate(rows)]
    scores = score_faults(
        create_df(spark, reviews, schemas.READING_REVIEWS), readings, SPLIT_DATE
    )
    assert [0 <= score <= 1 for (score,) in collect_tuples(scores, "fault_score")] == [
        True
    ] * 2


def neighbour_recall(found, daily_rain):
    rain_matrix = (
        pd.DataFrame(daily_rain)
        .pivot(index=0, columns=1, values=2)
        .astype(float)
        .fillna(0)
    )
    rain_matrix = rain_matrix[(rain_matrix >= 1).sum(axis=1) >= 5]
    unit_vectors = rain_matrix.to_numpy() / np.linalg.norm(
        rain_matrix, axis=1, keepdims=True
    )
    cosine_similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(rain_matrix))
    top_similarities = np.sort(cosine_similarities, axis=1)[:, -3:]
    assert len({row[:2] for row in found}) == len(found)
    assert max(collect_multiset(row[:1] for row in found).values()) <= 3
    hits = 0
    for station, neighbour, similarity in found:
        row, column = rain_matrix.index.get_loc(station), rain_matrix.index.get_loc(
            neighbour
        )
        assert 0.8 <= similarity == pytest.approx(cosine_similarities[row, column])
        hits += similarity >= top_similarities[row, 0] - 1e-9
    return hits / (top_similarities >= 0.8).sum()


def test_similar_stations_recall(spark, sample_dir):
    query = "SELECT station_name, observed_date, round(rain_mm, 2) FROM station_days"
    neighbours = collect_tuples(models.similar_rain_stations(spark, sample_dir))
    assert neighbour_recall(neighbours, select(sample_dir, query)) >= 0.95


@pytest.mark.parametrize("noise_of_copies", [0.0, 0.02])
def test_similar_stations_recall_with_small_search_window_and_many_near_duplicates(
    spark, noise_of_copies
):
    rng = np.random.default_rng(0)
    base_rain = rng.exponential(10, (201, 50)) * (rng.random((201, 50)) < 0.4)
    regional_rain = np.repeat(base_rain[1:], 5, axis=0) * rng.lognormal(
        0, 0.4, (1000, 50)
    )
    near_duplicates = base_rain[0] * rng.lognormal(0, noise_of_copies, (500, 50))
    rain = [
        (f"s{station}", parse_ts("2024-01-01") + timedelta(days=day), float(amount))
        for (station, day), amount in np.ndenumerate(
            np.vstack([regional_rain, near_duplicates]).round(2)
        )
        if amount
    ]
    readings = create_df(
        spark, [(name, day, 1.0, mm) for name, day, mm in rain], schemas.READINGS
    )
    assert (
        neighbour_recall(collect_tuples(similar_stations(readings, reach=8)), rain)
        >= 0.9
    )
