"""Test analytics that have no SQL equivalent against brute-force implementations."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.support import parse_ts, create_df, select, collect_tuples
from weirline import schemas
from weirline.analytics.change_points import segment_levels
from weirline.analytics.plausible_range import compute_plausible_ranges
from weirline.analytics.rain import compute_rolling_totals
from weirline.analytics.sketches import DURATION_PERCENTS
from weirline.plans import analytics


def group_by_station(rows):
    series = defaultdict(list)
    for name, *values in sorted(rows):
        series[name].append(tuple(values))
    return series


def compute_exact_segments(days):
    levels = [Fraction(level) for _, level in days]
    prefix_sums = [0, *accumulate(levels)]
    size = len(days)

    def score_split(split):
        return prefix_sums[split] ** 2 / split + (
            prefix_sums[-1] - prefix_sums[split]
        ) ** 2 / (size - split)

    split = max(range(3, size - 2), key=score_split, default=None)
    if (
        split
        and abs(
            prefix_sums[split] / split
            - (prefix_sums[-1] - prefix_sums[split]) / (size - split)
        )
        > 0.5
    ):
        return compute_exact_segments(days[:split]) + compute_exact_segments(
            days[split:]
        )
    return [
        (days[0][0], days[-1][0], size, pytest.approx(float(prefix_sums[-1] / size)))
    ]


def test_change_points(spark, data_dir):
    daily_medians = select(
        data_dir, "SELECT station_name, observed_date, median_level_m FROM station_days"
    )
    expected = {
        name: compute_exact_segments(series)
        for name, series in group_by_station(daily_medians).items()
    }
    assert (
        group_by_station(collect_tuples(analytics.level_change_points(spark, data_dir)))
        == expected
    )


def test_segmentation_breaks_ties_by_earliest_split(spark):
    levels = [0.1, 0.1, 0.1, 2.1, 4.1, 4.1, 4.1]
    rows = [
        ("a", parse_ts(f"2024-01-0{i + 1}"), level, None)
        for i, level in enumerate(levels)
    ]
    segments_df = segment_levels(create_df(spark, rows, schemas.READINGS))
    assert sorted(collect_tuples(segments_df, "start_date")) == [
        (date(2024, 1, 1),),
        (date(2024, 1, 4),),
    ]


def douglas_peucker_count(points):
    if len(points) <= 2:
        return len(points)
    (start, first_level), (end, last_level) = points[0], points[-1]
    errors = [
        abs(
            level
            - first_level
            - (last_level - first_level) * ((ts - start) / (end - start))
        )
        for ts, level in points
    ]
    max_error_index = errors.index(max(errors))
    if errors[max_error_index] <= 0.05:
        return 2
    return (
        douglas_peucker_count(points[: max_error_index + 1])
        + douglas_peucker_count(points[max_error_index:])
        - 1
    )


def test_downsampling_stays_within_error_and_size_bounds(spark, data_dir):
    full_series = group_by_station(
        select(data_dir, "SELECT station_name, observed_at, level_m FROM merged")
    )
    downsampled_series = group_by_station(
        collect_tuples(analytics.thin_level_series(spark, data_dir))
    )
    reference_count = 0
    for name, series in full_series.items():
        retained = downsampled_series[name]
        assert len(set(retained)) == len(retained) and set(retained) <= set(series)
        assert (retained[0], retained[-1]) == (series[0], series[-1])
        points, retained_points = (
            np.array(
                [((ts - series[0][0]).total_seconds(), level) for ts, level in rows]
            ).T
            for rows in (series, retained)
        )
        assert (
            np.abs(np.interp(points[0], *retained_points) - points[1]).max()
            <= 0.05 + 1e-6
        )
        days = groupby(series, lambda point: point[0].date())
        reference_count += sum(douglas_peucker_count(list(day)) for _, day in days)
    assert sum(map(len, downsampled_series.values())) <= 1.01 * reference_count


def test_duration_curve_rank_error_is_within_one_percent(spark, data_dir):
    query = "SELECT station_name, level_m FROM readings WHERE isfinite(level_m)"
    levels = group_by_station(select(data_dir, query))
    curves = group_by_station(
        collect_tuples(analytics.approx_level_quantiles(spark, data_dir))
    )
    assert curves.keys() == levels.keys()
    for name, curve in curves.items():
        percents, counts, estimates = zip(*curve)
        size = len(levels[name])
        assert (percents, set(counts)) == (DURATION_PERCENTS, {size})
        assert list(estimates) == sorted(estimates)
        for percent, estimate in zip(percents, estimates):
            min_rank = bisect_left(levels[name], (estimate,)) + 1
            max_rank = bisect_right(levels[name], (estimate,))
            tolerance = size / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= size * percent / 100 <= max_rank + tolerance
            )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = select(
        data_dir,
        """
        SELECT label, count(*), count(DISTINCT station_name),
            count(DISTINCT (station_name, observed_at))
        FROM readings, unnest(
            [strftime(observed_at, '%Y-%m-%d'), strftime(observed_at, '%Y-%m'), 'all']
        ) AS periods (label)
        GROUP BY label
        """,
    )
    assert sorted(
        collect_tuples(analytics.approx_distinct_observations(spark, data_dir))
    ) == [
        (
            label,
            n_rows,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for label, n_rows, *distinct_counts in sorted(exact_counts)
    ]


def test_rolling_totals_keep_precision_after_extreme_value(spark):
    amounts = [3.4e38, 0.2, 0.0, math.nan]
    rows = [
        ("a", parse_ts("2024-01-01") + timedelta(hours=i), 1.0, rain_mm)
        for i, rain_mm in enumerate(amounts)
    ]
    totals_df = compute_rolling_totals(
        create_df(spark, rows, schemas.READINGS), hours=(1, 2)
    )
    expected = [(3.4e38, 3.4e38), (0.2, 3.4e38), (0.0, 0.2), (None, 0.0)]
    assert [row[2:] for row in sorted(collect_tuples(totals_df))] == expected


@pytest.mark.parametrize("max_local_levels", [0, 100])
def test_keeps_level_at_exactly_three_standard_deviations(spark, max_local_levels):
    rows = [
        (
            str(base_level),
            parse_ts("2024-01-01") + timedelta(hours=i),
            base_level + 0.7 * (i == 0),
            None,
        )
        for base_level in (0.1, 2.3, 212.37, 1204.5)
        for i in range(10)
    ]
    ranges_df = compute_plausible_ranges(
        create_df(spark, rows, schemas.READINGS), max_local_levels
    )
    assert collect_tuples(ranges_df, "n_kept", "n_discarded") == [(10, 0)] * 4
