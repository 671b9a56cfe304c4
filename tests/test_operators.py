"""Test operators on edge cases with hand-computed results and with non-default parameters."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from dustline.operators import (
    charts,
    correlation,
    overview,
    ranking,
    readings,
    series,
    stations,
    trends,
)
from dustline.operators.medians import exact_medians
from dustline.operators.reshape import generate_integer_range
from dustline.schema import POLLUTANTS
from tests.builders import at, make_df, make_row, collect_tuples, collect_sorted

SECOND_IN_HOURS = 1 / 3600


def make_hourly_series(spark, values, column="pm25value", **fields):
    """Build a DataFrame of consecutive hourly readings for one station, skipping hours set to None."""
    rows = [
        make_row(h, **{column: v}, **fields)
        for h, v in enumerate(values)
        if v is not None
    ]
    return make_df(spark, rows)


def test_dash_placeholder_is_counted_but_excluded_from_mean(spark):
    df = make_df(spark, [make_row(pm25value=value) for value in (10, 20, "-", None)])
    assert collect_tuples(overview.latest_region_means(df), "avg_pm25", "n") == [
        (15, 4)
    ]
    assert collect_tuples(ranking.region_ranking(df), "avg_pm25", "n") == [(15, 3)]


def test_latest_collection_is_global_not_per_station(spark):
    df = make_df(
        spark, [make_row(0, region="gone", khaigrade=1), make_row(1, khaigrade=2)]
    )
    assert collect_tuples(overview.grade_distribution(df)) == [("north", 2, "보통", 1)]


def test_unknown_grades_share_label_but_are_grouped_separately(spark):
    df = make_df(spark, [make_row(khaigrade=grade) for grade in (1, "1.0", 9, None)])
    actual = collect_tuples(
        overview.grade_distribution(df), "khaigrade", "grade_label", "n"
    )
    assert actual == [(None, "미측정", 1), (1, "좋음", 2), (9, "미측정", 1)]


def test_latest_rows_include_earlier_collections_to_fill_limit(spark):
    df = make_df(
        spark,
        [
            make_row(0),
            make_row(1, None),
            make_row(1, "B"),
            make_row(1, "B"),
            make_row(2, "C"),
        ],
    )
    assert collect_tuples(overview.latest_rows(df, 3), "stationname") == [
        ("C",),
        ("B",),
        ("B",),
    ]


def test_peaks_are_computed_per_pollutant_and_sorted_nulls_last(spark):
    rows = [
        make_row(0, pm25value=9, pm10value=1),
        make_row(1, pm25value=1, pm10value=8),
    ]
    rows += [make_row(station="0", pm25value="-"), make_row(region="east", pm25value=9)]
    result_df = overview.peak_stations(make_df(spark, rows), 3)
    assert collect_tuples(result_df, "sidoname", "max_pm25", "max_pm10") == [
        ("east", 9, None),
        ("north", 9, 8),
        ("north", None, None),
    ]


def test_recent_profile_counts_collections_not_hours(spark):
    df = make_df(
        spark,
        [make_row(hour) for hour in (0, 50, 50.5, 200)]
        + [make_row(300, region="east")],
    )
    result_df = overview.recent_region_profile(df, "north", 3)
    assert collect_tuples(result_df, "collected_at") == [
        (at(201),),
        (at(51.5),),
        (at(51),),
    ]


def test_lookback_window_has_inclusive_start_and_no_upper_bound(spark):
    df = make_df(
        spark,
        [make_row(collected=h, pm25value=1) for h in (6 - SECOND_IN_HOURS, 6, 99)],
    )
    assert collect_tuples(
        ranking.region_ranking(df, at(12), timedelta(hours=6)), "n"
    ) == [(2,)]


def test_band_and_extremes_respect_custom_thresholds_and_count(spark):
    df = make_df(
        spark,
        [
            make_row(region=r, pm25value=v)
            for r, v in (("b", 9), ("a", 9), ("c", 4.996))
        ],
    )
    bands = collect_sorted(ranking.classify_band(df, low=5, high=8), "sidoname", "band")
    assert bands == [("a", "above"), ("b", "above"), ("c", "within")]
    extremes = collect_tuples(ranking.region_extremes(df, count=1), "side", "sidoname")
    assert extremes == [("highest", "a"), ("lowest", "c")]


def test_ranking_history_uses_inclusive_24_hour_window(spark):
    rows = [
        make_row(collected=1, pm25value=5),
        *(make_row(collected=h) for h in (25, 25 + SECOND_IN_HOURS)),
    ]
    result_df = ranking.region_ranking_history(make_df(spark, rows))
    assert collect_sorted(result_df) == [
        (at(1), "north", 5, 1, 1),
        (at(25), "north", 5, 1, 1),
    ]


def test_correlation_matches_pandas_with_missing_values_constants_and_large_offset(
    spark,
):
    rng = np.random.default_rng(1)
    readings_pdf = pd.DataFrame(
        rng.normal(size=(300, 6)).cumsum(axis=1).round(3), columns=POLLUTANTS
    )
    readings_pdf = readings_pdf.assign(so2=0.003, pm10=readings_pdf.pm10 + 1e8).mask(
        rng.random((300, 6)) < 0.3
    )
    rows = [
        make_row(**{f"{name}value": v for name, v in r.items()})
        for r in readings_pdf.to_dict("records")
    ]
    cells_df = correlation.correlation_cells(make_df(spark, rows).repartition(7))
    result_pdf = (
        correlation.pivot_to_matrix(cells_df)
        .toPandas()
        .set_index("pollutant")
        .astype(float)
    )
    np.testing.assert_allclose(result_pdf, readings_pdf.corr(), atol=1e-7)


def test_single_row_yields_null_correlation_and_rank(spark):
    df = make_df(spark, [make_row(pm10value=1, pm25value=2)])
    assert set(collect_tuples(charts.heatmap_cells(df), "r", "label", "strong")) == {
        (None, None, False)
    }
    assert collect_tuples(correlation.rank_pairs(df), "place") == [(None,)] * 15


def test_heatmap_label_keeps_sign_of_near_zero_negative_correlation(spark):
    pairs = [(-1, 1000.5), (0, 0), (1, 1000)]
    df = make_df(spark, [make_row(pm10value=x, pm25value=y) for x, y in pairs])
    cell_df = charts.heatmap_cells(df).where("row_index = 4 AND col_index = 5")
    assert collect_tuples(cell_df, "label") == [("-0.00",)]


def test_lag_correlation_detects_known_lag(spark):
    signal = list(np.random.default_rng(2).integers(10, 200, 60))
    west_df = make_hourly_series(spark, signal, "pm10value", region="west")
    east_df = make_hourly_series(spark, [None] * 3 + signal, "pm10value", region="east")
    result_df = correlation.region_lag_correlation(
        west_df.union(east_df), max_lag_hours=5
    )
    assert result_df.count() == 12
    assert collect_tuples(result_df.where("r > 0.9")) == [("west", "east", 3, 1, 60)]


def test_spike_detection_compares_exact_decimals_within_24_hour_window(spark):
    rows = [
        make_row(0, pm10value=10.05, pm25value=5),
        make_row(24, pm10value=30.15, pm25value=14.99),
    ]
    result_df = trends.detect_spikes(
        make_df(spark, [*rows, make_row(25, pm10value=90.44)])
    )
    assert collect_tuples(result_df) == [(at(24), 30.15, 10.05, 14.99, 5, True)]


def test_deduplication_keeps_latest_row_while_hourly_values_ignore_nulls(spark):
    rows = [
        make_row(pm25value=7, pm10value=1),
        *(make_row(collected=3, pm10value=v) for v in (5, 4, "-")),
    ]
    versions_df = make_df(spark, rows)
    assert collect_tuples(
        readings.deduplicate_readings(versions_df), "pm10", "pm25", "copies"
    ) == [(5, None, 4)]
    assert collect_tuples(
        readings.hourly_values(versions_df, "pm10", "pm25"), "pm10", "pm25"
    ) == [(5, 7)]


def test_reverted_value_is_not_reported_as_revision(spark):
    reported_values = [("23", "1"), ("9", "2"), ("23.0", "-")]
    rows = [
        make_row(collected=h, pm10value=pm10, pm25value=pm25)
        for h, (pm10, pm25) in enumerate(reported_values, 1)
    ]
    result_df = readings.reading_revisions(make_df(spark, rows))
    assert collect_tuples(result_df) == [
        ("north", "A", at(0), "pm25", 1, 2, at(1), at(2), 2)
    ]


def test_gap_fill_interpolates_only_short_gaps(spark):
    result_df = series.gap_fill(
        make_hourly_series(spark, [10, None, None, 40, None, None, None, 0]), 2
    )
    assert collect_sorted(result_df, "hour", "pm25", "filled") == [
        (at(0), 10, False),
        (at(1), 20, True),
        (at(2), 30, True),
        (at(3), 40, False),
        (at(7), 0, False),
    ]


def test_missing_hour_ends_consecutive_run(spark):
    df = make_hourly_series(spark, [8, "8.0", 8, None, 8, 8, 5, 9, 9])
    stuck_df = series.stuck_sensors(df, min_hours=3)
    assert collect_tuples(stuck_df, "first_hour", "last_hour", "value") == [
        (at(0), at(2), 8)
    ]
    episodes = collect_sorted(
        series.exceedance_episodes(df, limit=5), "peak_hour", "hours"
    )
    assert episodes == [(at(0), 3), (at(4), 2), (at(7), 2)]


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 4, 100], [1, 2, 2, 3, 4, 90], [5, 5, 5, 90], [7]]
)
def test_outliers_use_exact_medians(spark, values):
    df = make_df(
        spark, [make_row(station=str(n), pm25value=v) for n, v in enumerate(values)]
    )
    deviations = np.abs(values - np.median(values))
    median_abs_deviation = np.median(deviations)
    result_df = series.station_outliers(df, spreads=4).orderBy("stationname")
    assert collect_tuples(result_df, "outlier_hours", "mean_deviation") == [
        (
            int(median_abs_deviation > 0 and deviation > 4 * median_abs_deviation),
            deviation,
        )
        for deviation in deviations
    ]


def test_exact_medians_match_numpy_within_and_across_buckets(spark):
    rng = np.random.default_rng(3)
    groups = [
        rng.normal(mean, stddev, size).round(decimals)
        for mean, stddev in ((0, 1), (-50, 30), (20, 0.01), (0, 1e200))
        for size in (1, 2, 7, 500, 501)
        for decimals in (0, 9)
    ]
    rows = [
        {"key": key, "v": v, "count": 1}
        for key, values in enumerate(groups)
        for v in values
    ]
    result_df = exact_medians(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["key"], "v", "median"
    )
    assert collect_sorted(result_df) == list(enumerate(map(np.median, groups)))


def test_detects_outages_at_start_across_missing_hour_and_at_end(spark):
    station_rows = [
        make_row(0),
        make_row(1, covalue=1),
        make_row(2, covalue="-"),
        make_row(30, covalue=1),
    ]
    null_station_rows = [make_row(hour, None) for hour in (-9, 5, 31)]
    result_df = stations.station_outages(
        make_df(spark, station_rows + null_station_rows)
    )
    assert collect_sorted(
        result_df, "down_from", "down_to", "collections", "recovered_at"
    ) == [
        (at(1), at(1), 1, at(2)),
        (at(3), at(6), 2, at(31)),
        (at(32), at(32), 1, None),
    ]


def test_returning_to_previous_network_creates_new_version(spark):
    df = make_hourly_series(spark, ["city", None, "city", "road", "city"], "mangname")
    result_df = stations.station_network_history(df)
    assert collect_sorted(
        result_df, "version", "mangname", "valid_from", "valid_to", "last_seen"
    ) == [
        (1, "city", at(1), at(4), at(3)),
        (2, "road", at(4), at(5), at(4)),
        (3, "city", at(5), None, at(5)),
    ]


def test_integer_range_is_contiguous_across_blocks(spark):
    bounds_df = spark.sql("SELECT explode(array(-3, 22)) AS v")
    assert collect_sorted(generate_integer_range(bounds_df, "v", block=5)) == [
        (v,) for v in range(-3, 23)
    ]
