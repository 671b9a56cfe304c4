"""Test models and sketches against brute-force results, synthetic ground truth and holdout data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dustline.functions.parsing import event_time
from dustline.models import (
    adjustment,
    apportionment,
    clusters,
    forecast,
    grades,
    linear,
    peers,
)
from dustline.operators import sketches
from dustline.operators.cleaning import with_readings
from dustline.operators.readings import hourly_values
from dustline.plans import estimates
from dustline.schema import GASES, MEASUREMENTS_SCHEMA, POLLUTANTS, STATION_COLUMNS
from dustline.sources.tables import align_to_schema, read_measurements
from tests.builders import at, make_df, make_row, collect_tuples, collect_sorted

POLLUTANT_COLUMNS = list(POLLUTANTS)


def readings_to_pandas(measurements) -> pd.DataFrame:
    return with_readings(measurements, [*STATION_COLUMNS, "collected_at"]).toPandas()


def readings(values) -> dict:
    return {f"{name}value": value for name, value in zip(POLLUTANTS, values)}


@pytest.fixture(params=["sample_dir", "messy_dir"])
def measurements(spark, request):
    return read_measurements(spark, request.getfixturevalue(request.param))


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir"])
@pytest.mark.parametrize("accuracy", [500, 1000, 5000])
def test_approx_percentiles_are_within_rank_error_bound(
    spark, request, folder, accuracy
):
    df = read_measurements(spark, request.getfixturevalue(folder))
    long_pdf = (
        readings_to_pandas(df)
        .fillna({"sidoname": "?"})
        .melt("sidoname", POLLUTANT_COLUMNS)
        .dropna()
    )
    groups = {
        key: np.sort(v)
        for key, v in long_pdf.groupby(["sidoname", "variable"])["value"]
    }
    actual = (
        sketches.approx_percentiles(df.repartition(5), accuracy).fillna("?").collect()
    )
    assert {(r.sidoname, r.pollutant): r.n for r in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row, (quantile, name) in product(
        actual, {0.5: "p50", 0.95: "p95", 0.99: "p99"}.items()
    ):
        ranks = 1 + np.flatnonzero(groups[row.sidoname, row.pollutant] == row[name])
        assert np.abs(ranks - quantile * row.n).min() <= row.n / accuracy + 1


def test_station_counts_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(120_000).selectExpr(
        "string(id % 2) AS sidoname",
        "string(id DIV 2 % 40000) AS stationname",
        "timestamp_ntz '2025-03-30 02:00:00' + make_dt_interval(int(id DIV 60000)) AS collected_at",
    )
    counts = sketches.station_counts(sketches.station_sketches(df)).collect()
    assert len(counts) == 9
    for row in counts:
        num_regions = 1 if row.sidoname else 2
        expected_per_region = (
            (30_000, 30_000) if row.collected_date else (60_000, 40_000)
        )
        assert row.n == num_regions * expected_per_region[0]
        assert row.stations == pytest.approx(
            num_regions * expected_per_region[1], rel=0.03
        )


def test_stored_station_sketches_are_exact_at_low_cardinality(spark, messy_dir):
    valid_pdf = readings_to_pandas(read_measurements(spark, messy_dir)).dropna(
        subset=STATION_COLUMNS
    )
    counts_df = estimates.approx_station_counts(spark, messy_dir)
    total_df = counts_df.where("collected_date IS NULL AND sidoname IS NULL")
    assert collect_tuples(total_df, "n", "stations") == [
        (len(valid_pdf), valid_pdf.groupby(list(STATION_COLUMNS)).ngroups)
    ]


def test_principal_components_match_numpy_svd(measurements):
    complete_pdf = readings_to_pandas(measurements)[POLLUTANT_COLUMNS].dropna()
    _, singular_values, components = np.linalg.svd(
        (complete_pdf - complete_pdf.mean()) / complete_pdf.std(ddof=0), False
    )
    components *= np.sign(components[range(6), np.abs(components).argmax(axis=1)])[
        :, None
    ]
    result_pdf = linear.pollutant_components(measurements).toPandas()
    assert set(result_pdf.n) == {len(complete_pdf)}
    loadings = result_pdf.pivot(
        index="component", columns="pollutant", values="loading"
    )[POLLUTANT_COLUMNS]
    np.testing.assert_allclose(loadings, components, atol=1e-8)
    variance_ratios = result_pdf.groupby("component").variance_share.first()
    np.testing.assert_allclose(
        variance_ratios, singular_values**2 / len(complete_pdf) / 6
    )


def test_principal_components_are_empty_with_constant_pollutant(spark):
    values = np.random.default_rng(1).random((50, 5))
    df = make_df(
        spark, [make_row(**readings([0.003, *other_values])) for other_values in values]
    )
    assert linear.pollutant_components(df.repartition(7)).isEmpty()


def test_regression_matches_least_squares(measurements):
    complete_pdf = readings_to_pandas(measurements).dropna(
        subset=["sidoname", *GASES, "pm25"]
    )
    expected = {}
    for region, group in complete_pdf.groupby("sidoname"):
        if len(group) >= 30:
            design_matrix = np.column_stack([np.ones(len(group)), group[list(GASES)]])
            coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, group.pm25)
            r2 = 1 - np.var(group.pm25 - design_matrix @ coefficients) / np.var(
                group.pm25
            )
            expected_fit = [
                pytest.approx(x, rel=1e-7) if rank == 5 else None
                for x in (*coefficients, r2)
            ]
            expected[region] = [len(group), *expected_fit]
    actual = {
        region: fit for region, *fit in linear.pm25_regression(measurements).collect()
    }
    assert actual and actual == expected


def test_regression_handles_collinearity_and_zero_variance(spark):
    rows = []
    for a, b, c, d, y in np.random.default_rng(2).integers(1, 99, (40, 5)) / 1000:
        rows.append(
            make_row(region="collinear", **readings([a, b, c, f"{a + b:.3f}", 0, y]))
        )
        rows.append(make_row(region="constant gas", **readings([0.003, b, c, d, 0, y])))
        rows.append(make_row(region="constant dust", **readings([a, b, c, d, 0, 0.7])))
    result_df = linear.pm25_regression(make_df(spark, rows).repartition(5))
    assert collect_sorted(result_df, "sidoname", "intercept", "b_co", "r2") == [
        ("collinear", None, None, None),
        ("constant dust", pytest.approx(0.7), 0, None),
        ("constant gas", None, None, None),
    ]


def brute_force_levels(hourly_pdf: pd.DataFrame) -> dict:
    """Compute reference adjusted station means using dense least squares.

    The weighted minimum-norm solution gives hour effects that average zero within each
    connected component.
    """
    adjusted_means = {}
    eligible_pdf = hourly_pdf[
        hourly_pdf.groupby(list(STATION_COLUMNS)).pm25.transform("size") >= 24
    ]
    for region, group in eligible_pdf.groupby("sidoname"):
        hour_dummies = pd.get_dummies(group.hour, dtype=float)
        hour_dummies /= np.sqrt(hour_dummies.sum())
        station_names = group.stationname
        design_matrix = hour_dummies - hour_dummies.groupby(station_names).transform(
            "mean"
        )
        hour_effects = np.linalg.lstsq(design_matrix, group.pm25, rcond=1e-9)[0]
        means = (
            (group.pm25 - hour_dummies.to_numpy() @ hour_effects)
            .groupby(station_names)
            .mean()
        )
        adjusted_means |= {(region, station): mean for station, mean in means.items()}
    return adjusted_means


def assert_levels_match(measurements):
    result_rows = adjustment.station_adjusted_means(measurements).collect()
    expected = brute_force_levels(hourly_values(measurements, "pm25").toPandas())
    actual = {(r.sidoname, r.stationname): r.adjusted_pm25 for r in result_rows}
    assert actual and actual == pytest.approx(expected, abs=1e-7)


def test_adjusted_means_match_dense_least_squares(measurements):
    assert_levels_match(measurements)


def test_adjusted_means_handle_minimal_overlap_and_disconnected_components(spark):
    rng = np.random.default_rng(3)
    start_hours = {f"chain {n}": 23 * n for n in range(6)} | {
        "a": 500,
        "b": 510,
        "alone": 900,
    }
    rows = [
        make_row(hour, station, pm25value=hour // 7 + rng.integers(30))
        for station, start in start_hours.items()
        for hour in range(start, start + 24)
    ]
    insufficient_history_rows = [
        make_row(hour, "short", pm25value=5) for hour in (0, 500, 900)
    ]
    assert_levels_match(make_df(spark, rows + insufficient_history_rows))


def assert_valid_clusters(clusters_pdf: pd.DataFrame, num_clusters: int):
    means = clusters_pdf[POLLUTANT_COLUMNS]
    points = (means - means.mean()) / means.std(ddof=0)
    points.loc[:, means.nunique() == 1] = 0
    centroids = points.groupby(clusters_pdf.cluster_id).mean()
    assert list(centroids.index) == list(range(num_clusters))
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[range(len(clusters_pdf)), clusters_pdf.cluster_id]
    np.testing.assert_allclose(clusters_pdf.distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99


def test_clustering_converges_and_is_deterministic(measurements):
    clusters_df = clusters.station_clusters(measurements)
    clusters_pdf = clusters_df.toPandas()
    assert_valid_clusters(clusters_pdf, 4)
    means = (
        readings_to_pandas(measurements)
        .groupby(list(STATION_COLUMNS))[POLLUTANT_COLUMNS]
        .mean()
        .dropna()
    )
    pd.testing.assert_frame_equal(
        clusters_pdf.set_index(list(STATION_COLUMNS))[POLLUTANT_COLUMNS].sort_index(),
        means,
    )
    rerun_df = clusters.station_clusters(measurements.repartition(9))
    assert collect_sorted(rerun_df, *STATION_COLUMNS, "cluster_id") == collect_sorted(
        clusters_df, *STATION_COLUMNS, "cluster_id"
    )


@pytest.mark.parametrize("odd_ones", [[], [2], [1.001, 1.002, 900]])
def test_clustering_handles_few_distinct_points(spark, odd_ones):
    values = [1] * 60 + odd_ones
    rows = [
        make_row(station=str(n), **readings([0.003] * 5 + [v]))
        for n, v in enumerate(values)
    ]
    clusters_df = clusters.station_clusters(make_df(spark, rows))
    assert_valid_clusters(clusters_df.toPandas(), len(set(values)))


def peer_ratios(measurements) -> pd.DataFrame:
    """Return the ``ratio`` of each station's peer distance to its exact nearest-neighbor distance."""
    readings_pdf = readings_to_pandas(measurements)
    profiles = readings_pdf.pivot_table(
        "pm25", list(STATION_COLUMNS), readings_pdf.collected_at.dt.hour
    )
    profiles = profiles.reindex(columns=range(24)).dropna()
    profiles = profiles[profiles.groupby("sidoname")[0].transform("size") > 1]
    matches = peers.similar_stations(measurements).collect()
    assert sorted((r.sidoname, r.stationname) for r in matches) == sorted(
        profiles.index
    )
    profiles_by_region = {
        region: profiles.loc[region] for region in profiles.index.unique(0)
    }
    ratios = []
    for region, station, peer, distance in matches:
        points = profiles_by_region[region].to_numpy()
        get_index = profiles_by_region[region].index.get_loc
        distances = np.linalg.norm(points - points[get_index(station)], axis=1)
        distances[get_index(station)] = np.inf
        assert distance == pytest.approx(distances[get_index(peer)], abs=1e-9)
        ratios.append((region, (distance + 1e-12) / (distances.min() + 1e-12)))
    return pd.DataFrame(ratios, columns=["region", "ratio"])


def test_peer_search_finds_exact_nearest_neighbors_in_small_regions(measurements):
    assert peer_ratios(measurements).ratio.max() == pytest.approx(1)


def test_peer_search_handles_skewed_region_sizes(spark):
    region_expr = """CASE WHEN n < 5000 THEN 'large' WHEN n < 5020 THEN 'small'
        WHEN n < 5420 THEN 'crowded' ELSE 'island' END"""
    # All profiles are random except for 150 identical ones in the 'crowded' region.
    station_hours_df = spark.range(5421 * 24).selectExpr(
        "id DIV 24 AS n", "int(id % 24) AS hour"
    )
    df = station_hours_df.selectExpr(
        f"{region_expr} AS sidoname",
        "string(n) AS stationname",
        "string(pmod(xxhash64(least(n, 5270), hour), 300) / 10) AS pm25value",
        "timestamp_ntz '2025-03-29 00:00:00' + make_dt_interval(0, hour) AS collected_at",
    )
    ratios_pdf = peer_ratios(align_to_schema(df, MEASUREMENTS_SCHEMA))
    hit_rates = (ratios_pdf.ratio <= 1.25).groupby(ratios_pdf.region).mean()
    assert (
        list(hit_rates.index) == ["crowded", "large", "small"]
        and hit_rates.min() >= 0.9
    )


def test_forecast_beats_naive_baseline(spark, medium_dir):
    df = read_measurements(spark, medium_dir)
    backtest = forecast.backtest_pm25(df)
    errors = backtest.errors()
    assert errors.hours > 1000 and errors.forecast_rmse < 0.95 * errors.repeat_rmse
    repartitioned_backtest = forecast.backtest_pm25(df.repartition(5))
    assert collect_sorted(repartitioned_backtest.forecasts) == collect_sorted(
        backtest.forecasts
    )


@pytest.mark.parametrize("first_hour", [17, 16, 14])
def test_forecast_beats_naive_baseline_with_short_history(
    spark, medium_dir, first_hour
):
    start = F.lit(f"2025-04-01 {first_hour}:00").cast("timestamp_ntz")
    recent_df = read_measurements(spark, medium_dir).where(event_time() >= start)
    errors = forecast.backtest_pm25(recent_df).errors()
    assert errors.hours > 1000 and errors.forecast_rmse < errors.repeat_rmse


def test_forecast_weights_are_robust_to_outliers(spark, sample_dir):
    df = read_measurements(spark, sample_dir)
    outlier_rows = [
        make_row(hour, pm25value=value)
        for hour, value in enumerate([5, 1e9, 7, 1e200, 1e200, 3])
    ]
    backtest_with_outliers = forecast.backtest_pm25(
        df.unionByName(make_df(spark, outlier_rows))
    )
    assert backtest_with_outliers.weights == pytest.approx(
        forecast.backtest_pm25(df).weights, abs=0.05
    )


def test_forecast_covers_test_period_without_data_leakage(spark):
    values = np.random.default_rng(5).integers(10, 50, (3, 100))

    def run_backtest(last_unmodified_hour):
        rows = [
            make_row(
                hour,
                str(station),
                pm25value=value if hour <= last_unmodified_hour else 500,
            )
            for (station, hour), value in np.ndenumerate(values)
            if (station, hour) != (0, 80)
        ]
        return forecast.backtest_pm25(make_df(spark, rows)).forecasts

    original_df = run_backtest(99)
    perturbed_df = run_backtest(89)
    assert collect_sorted(original_df, "stationname", "hour", "actual", "previous") == [
        (str(station), at(hour), values[station, hour], values[station, hour - 1])
        for station, hour in product(range(3), range(77, 100))
        if (station, hour) not in {(0, 80), (0, 81)}
    ]
    cutoff_filter = "hour <= timestamp_ntz '2025-04-02 18:00:00'"
    columns = ("stationname", "hour", "forecast")
    assert collect_sorted(original_df.where(cutoff_filter), *columns) == collect_sorted(
        perturbed_df.where(cutoff_filter), *columns
    )


@pytest.mark.parametrize("options", [{}, {"max_training_rows": 1500}])
def test_grade_model_beats_majority_class_baseline_on_holdout(
    spark, sample_dir, options
):
    df = read_measurements(spark, sample_dir)
    result = grades.estimate_grades(df, **options)
    errors = result.errors()
    assert errors.model_error < 0.2 * errors.commonest_error
    key_columns = (*STATION_COLUMNS, "collected_at")
    assert collect_sorted(result.rows, *key_columns) == collect_sorted(df, *key_columns)


def test_grade_model_does_not_train_on_holdout_labels(spark):
    training_rows = [
        make_row(collected=1, pm25value=v, khaigrade=1 + (v > 20)) for v in range(40)
    ]
    holdout_rows = [
        make_row(collected=6, pm25value=v, khaigrade=4)
        for v in (5, 30)
        for _ in range(100)
    ]
    result_df = grades.estimate_grades(
        make_df(spark, [*training_rows, *holdout_rows, make_row(collected=12)])
    ).rows
    assert collect_sorted(
        result_df.where("is_test").distinct(), "actual_grade", "estimated_grade"
    ) == [
        (None, None),
        (4, 1),
        (4, 2),
    ]


def test_non_negative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(6)
    basis = rng.random((4, 6))
    targets = rng.normal(0.5, 1, (500, 6))
    weights = apportionment.non_negative_least_squares(targets, basis)
    gradient = (weights @ basis - targets) @ basis.T
    assert weights.min() >= 0 and gradient.min() > -1e-6
    np.testing.assert_allclose(weights * gradient, 0, atol=1e-9)


def test_apportionment_recovers_synthetic_sources(spark):
    true_profiles = {
        "blown-in dust": [0, 0, 0, 0, 100, 12],
        "photochemistry": [0.001, 0.05, 0.06, 0, 4, 4],
        "combustion": [0.003, 0.6, 0, 0.04, 20, 16],
    }
    rng = np.random.default_rng(7)
    strengths = rng.gamma(0.5, 1, (4000, 3))
    concentrations = (
        strengths
        @ np.array(list(true_profiles.values()))
        * rng.normal(1, 0.02, (4000, 6))
    )
    rows = [make_row(**readings(values.round(6))) for values in concentrations]

    outlier_rows = [
        make_row(**readings([1, 1, 1, 1, 1e12, 1])),
        make_row(**readings([-5, 1e300, 0, 0, 0, 0])),
    ]
    profiles = apportionment.learn_profiles(
        make_df(spark, rows[:3000] + outlier_rows), sources=3
    )
    holdout_result_df = apportionment.apportion(make_df(spark, rows[3000:]), profiles)
    expected = {
        name: strengths[3000:, source_index].mean() * true_profiles[name][-1]
        for source_index, name in enumerate(true_profiles)
    }
    actual = dict(collect_tuples(holdout_result_df, "source", "pm25"))
    assert actual == pytest.approx({**expected, "unattributed": 0}, abs=0.5)


def test_source_contributions_sum_to_daily_mean(measurements):
    result_df = apportionment.apportion(
        measurements, apportionment.learn_profiles(measurements)
    )
    keys = ["sidoname", "collected_date"]
    sums_df = result_df.groupBy(*keys).agg(F.sum("pm10"), F.sum("pm25"))
    date_col = F.to_date("collected_at").alias("collected_date")
    means_df = (
        with_readings(measurements, ["sidoname", date_col])
        .groupBy(*keys)
        .avg("pm10", "pm25")
    )
    expected = [r for r in collect_sorted(means_df) if r[2:] != (None, None)]
    assert collect_sorted(sums_df) == [
        (*r[:2], *map(pytest.approx, r[2:])) for r in expected
    ]
