"""Tests for approximations, sigma clipping and models against exact results or held-out days."""

from __future__ import annotations

import bisect
import datetime
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeferry.operators.clipping import sigma_clip
from lakeferry.operators.clustering import k_means
from lakeferry.operators.regression import fit_linear
from lakeferry.plans import climate, estimates, models
from lakeferry.plans.shared_sql import DAILY_MEANS, DATED
from lakeferry.readings import MEASURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def many_stations(samples, data_dir) -> str:
    """Return a data directory with enough stations and years to train models."""
    return max(
        data_dir,
        str(samples / "sf0.01"),
        key=lambda d: len(read_rows(d, "catalog_tables")),
    )


def _keys(data_dir: str, table: str) -> list[tuple[str, str]]:
    return [(row.station, row.time) for row in read_rows(data_dir, table)]


def test_approx_key_counts_are_within_tolerance(spark, data_dir):
    stored_keys, update_keys = (
        set(_keys(data_dir, t)) for t in ("lake_readings", "reading_updates")
    )
    key_sets = (stored_keys, update_keys, stored_keys | update_keys)
    exact_counts = [
        Counter(station for station, time in keys if time is not None)
        for keys in key_sets
    ]

    rows = collect_rows(estimates.approx_key_counts(spark, data_dir))

    pairs = [
        (counts[row.station], estimate)
        for row in rows
        for counts, estimate in zip(exact_counts, row[1:])
    ]
    assert sorted(row.station for row in rows) == sorted(
        {station for station, _ in key_sets[2]}
    )
    assert all(
        abs(estimate - n) <= (max(0.15 * n, 2) if n else 0) for n, estimate in pairs
    )
    assert (
        sum(abs(estimate - n) > max(0.05 * n, 2) for n, estimate in pairs)
        <= len(pairs) / 100
    )


def test_approx_match_screen_has_no_false_negatives(spark, data_dir):
    stored_keys = set(_keys(data_dir, "lake_readings"))
    update_counts = Counter(
        key for key in _keys(data_dir, "reading_updates") if key[1] is not None
    )

    rows = collect_rows(estimates.approx_match_screen(spark, data_dir))

    false_positive_flags = [
        row.maybe_stored for row in rows if row[:2] not in stored_keys
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, n) for key, n in update_counts.items()]
    )
    assert all(row.maybe_stored for row in rows if row[:2] in stored_keys)
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for row in read_rows(data_dir, "lake_readings"):
        for measure, value in zip(MEASURES, row[2:]):
            if value is not None and math.isfinite(value):
                values[row.station, measure].append(value)

    rows = collect_rows(estimates.approx_measure_quantiles(spark, data_dir))

    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(v)) for key, v in values.items()]
    )
    for station, measure, n, *quantiles in rows:
        sorted_values = sorted(values[station, measure])
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = bisect.bisect_left(sorted_values, value) + 1
            max_rank = bisect.bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.002 * n - 1 <= probability * n <= max_rank + 0.002 * n + 1
            )


def test_monthly_normals_are_sigma_clipped_until_convergence(spark, data_dir):
    query = f"""WITH {DATED} SELECT station, month(day), list(tavg)
                  FROM dated WHERE isfinite(tavg) GROUP BY ALL"""
    groups = collect_rows(run_sql(data_dir, query))

    expected = [(*group, *brute_force.sigma_clip(values)) for *group, values in groups]
    assert_same_rows(
        climate.outlier_clipping(spark, data_dir), expected, tolerance=1e-9
    )


def test_sigma_clip_handles_groups_exceeding_values_per_row(spark):
    rng = random.Random(3)
    outliers = [-999.0, -999.0, 75.0, 1e12]
    groups = {
        size: [rng.gauss(20, 2) for _ in range(size)] + outliers
        for size in (0, 40, 400)
    }
    rows = [
        (size, value)
        for size, values in groups.items()
        for value in [*values, math.nan, None]
    ]

    clipped_df = sigma_clip(
        create_dataframe(spark, "g int, v double", rows), ["g"], "v", values_per_row=100
    )

    expected = [
        (size, *brute_force.sigma_clip(values)) for size, values in groups.items()
    ]
    for row, expected_row in zip(
        sorted(collect_rows(clipped_df)), expected, strict=True
    ):
        assert row == pytest.approx(expected_row, rel=1e-12)
    assert expected[-1][3] >= 3


def _fit_least_squares(features: list[list[float]], targets: list[float]) -> np.ndarray:
    return np.linalg.lstsq(np.array(features), np.array(targets))[0]


def test_missing_tavg_is_imputed_with_least_squares(spark, data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "lake_readings")
        if None not in (row.tmin, row.tmax)
    ]
    eligible = [row for row in rows if -90 <= row.tmin <= row.tmax <= 60]
    train = [
        row
        for row in eligible
        if row.tavg is not None and row.tmin <= row.tavg <= row.tmax
    ]
    coef = _fit_least_squares(
        [[1, row.tmin, row.tmax] for row in train], [row.tavg for row in train]
    )

    expected = [
        (
            row.station,
            row.time,
            row.tmin,
            row.tmax,
            float(coef @ [1, row.tmin, row.tmax]),
        )
        for row in eligible
        if row.tavg is None
    ]
    assert_same_rows(models.impute_tavg(spark, data_dir), expected, tolerance=1e-6)


def test_fit_linear_returns_null_model_when_rank_deficient(spark):
    points = {
        "in step": [(0.1 * i, 0.1 * i + 5.1, float(i % 3)) for i in range(50)],
        "constant": [(0.1, float(i), float(i)) for i in range(50)],
        "too few": [(1.0, 2.0, 3.0), (2.0, 7.0, 1.0)],
        "plane": [(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (0.0, 1.0, 4.0)],
    }
    rows = [(name, *point) for name in points for point in points[name]]

    df = create_dataframe(spark, "name string, x double, y double, z double", rows)
    fits = dict(
        collect_rows(fit_linear(df, ["x", "y"], "z", ["name"]).select("name", "model"))
    )

    assert fits.pop("plane") == pytest.approx({"intercept": 1, "x": 2, "y": 3})
    assert list(fits.values()) == [None] * 3


def test_seasonal_trend_fits_noiseless_series_exactly(spark, tmp_path):
    def make_reading(day: int) -> tuple:
        years = day / 365.25
        tavg = 15 + 0.3 * years + 20 * math.sin(math.tau * years + 1)
        return (
            "s",
            str(datetime.date(2020, 1, 1) + datetime.timedelta(day)),
            tavg,
            *[None] * 3,
        )

    input_dir = write_tables(
        tmp_path, lake_readings=map(make_reading, range(900, 1265))
    )

    assert_same_rows(
        models.seasonal_trend(spark, input_dir), [("s", 365, 0.3, 20.0, 0.0)], 1e-6
    )


def test_seasonal_trend_is_fitted_per_station(spark, many_stations):
    query = f"""WITH {DAILY_MEANS}
                 SELECT station, list((day - DATE '2020-01-01') / 365.25), list(tavg)
                 FROM daily GROUP BY station HAVING count(*) >= 365"""
    expected = []
    for station, years, values in collect_rows(run_sql(many_stations, query)):
        features = [
            [1, t, math.cos(math.tau * t), math.sin(math.tau * t)] for t in years
        ]
        coef = _fit_least_squares(features, values)
        rmse = math.sqrt(np.mean((features @ coef - values) ** 2))
        expected.append(
            (station, len(values), float(coef[1]), math.hypot(*coef[2:]), rmse)
        )

    assert expected
    assert_same_rows(
        models.seasonal_trend(spark, many_stations), expected, tolerance=1e-6
    )


def test_rain_prediction_outperforms_base_rate(spark, many_stations):
    examples = f"""WITH {DATED}, known AS (SELECT station, day, max(prcp) > 0 AS wet FROM dated
                                           WHERE prcp BETWEEN 0 AND 2000 GROUP BY ALL)
                   SELECT * FROM known SEMI JOIN (SELECT station, day + 1 AS day FROM known)
                   USING (station, day)"""
    examples = collect_rows(run_sql(many_stations, examples))
    base_rate = np.mean(
        [row.wet for row in examples if row.day < datetime.date(2023, 7, 1)]
    )

    predictions = collect_rows(models.rain_next_day(spark, many_stations))

    held_out = [row for row in examples if row.day >= datetime.date(2023, 7, 1)]
    assert_same_rows([row[:3] for row in predictions], held_out)
    assert all(0 <= row.probability <= 1 for row in predictions)
    brier_score = np.mean([(row.probability - row.wet) ** 2 for row in predictions])
    assert brier_score <= 0.9 * np.mean(
        [(base_rate - row.wet) ** 2 for row in predictions]
    )


def test_rain_prediction_has_no_leakage_from_target_or_future_days(spark, tmp_path):
    def predict_probabilities(*trailing_prcp: float) -> list[float]:
        rain = [0.0, 1.0, 1.0] * 4 + list(trailing_prcp)
        days = (
            datetime.date(2023, 6, 21) + datetime.timedelta(i) for i in range(len(rain))
        )
        rows = [
            ("s", str(day), None, None, None, prcp) for day, prcp in zip(days, rain)
        ]
        input_dir = write_tables(tmp_path / str(trailing_prcp[0]), lake_readings=rows)
        return [
            row.probability
            for row in sorted(collect_rows(models.rain_next_day(spark, input_dir)))
        ]

    assert predict_probabilities(0.0, 0.0)[:-1] == predict_probabilities(9.0, 9.0)[:-1]


def _assert_clusters_converged(
    points: np.ndarray, labels: np.ndarray, distances: list[float]
):
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert set(labels) == set(range(5))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.99
    assert (
        np.square(distances).sum() <= np.square(points - points.mean(axis=0)).sum() / 2
    )


def test_stations_form_five_compact_climate_clusters(spark, many_stations):
    query = f"""WITH {DATED} SELECT station, list(mean ORDER BY month)
                  FROM (SELECT station, month(day) AS month, avg(tavg) AS mean FROM dated
                        WHERE tavg BETWEEN -90 AND 60 GROUP BY ALL)
                  GROUP BY station HAVING count(*) = 12 ORDER BY station"""
    stations, profiles = zip(*collect_rows(run_sql(many_stations, query)))

    result_cols = zip(
        *sorted(collect_rows(models.station_climate_clusters(spark, many_stations)))
    )

    actual_stations, annual_means, labels, distances = result_cols
    assert actual_stations == stations
    assert annual_means == pytest.approx(np.mean(profiles, axis=1), abs=1e-9)
    _assert_clusters_converged(np.array(profiles), np.array(labels), list(distances))


def test_k_means_converges_with_more_blobs_than_clusters(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 2)) + 6 * rng.integers(0, 3, size=(300, 2))
    df = create_dataframe(spark, "point array<double>", zip(points.tolist())).coalesce(
        2
    )

    points, labels, distances = zip(*collect_rows(k_means(df, "point", 5)))

    _assert_clusters_converged(np.array(points), np.array(labels), list(distances))


def test_k_means_caps_clusters_at_distinct_point_count(spark):
    df = create_dataframe(
        spark, "point array<double>", [([0.1, 2.0],), ([3.0, 4.0],)] * 3
    )

    clustered = collect_rows(k_means(df, "point", 5))

    assert Counter(row.cluster for row in clustered) == {0: 3, 1: 3}
    assert [row.distance for row in clustered] == pytest.approx([0] * 6, abs=1e-9)
