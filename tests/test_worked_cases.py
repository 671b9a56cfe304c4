"""Test edge cases of reports and data quality checks against hand-calculated results."""

from datetime import date

from pytest import approx

from dustline.operators import (
    cleaning,
    correlation,
    input_quality,
    overview,
    ranking,
    series,
    stations,
    table_quality,
    trends,
)
from dustline.plans import analysis
from dustline.schema import MANUAL_ROWS_SCHEMA, REGION_ZONES_SCHEMA
from dustline.sources.tables import DatedArchive
from tests.builders import (
    at,
    make_df,
    make_row,
    make_staged_files,
    collect_tuples,
    collect_sorted,
)
from tests.messy_data import write_tables

SECOND_IN_HOURS = 1 / 3600
DAY = date(2025, 3, 30)
NEXT_DAY = date(2025, 3, 31)


def test_hourly_trend_filters_by_collection_time_and_groups_by_measurement_hour(spark):
    rows = [
        make_row(-50, collected=0, pm10value=10.01),
        make_row(-49.5, collected=168, pm10value=10, pm25value="-"),
        make_row(-50, collected=-SECOND_IN_HOURS, pm10value=999),
        make_row(2, datatime="2025-3-30 2:00", pm25value=4),
        make_row(2, datatime="2025-03-30 24:00", pm25value=999),
    ]
    result_df = trends.hourly_trend(make_df(spark, rows))
    assert collect_tuples(result_df) == [(at(-50), 10.01, None), (at(2), None, 4)]


def test_zone_comparison_averages_rows_and_groups_unmatched_regions(spark):
    values = [
        ("a", 10),
        ("a", 10),
        ("b", 40),
        ("c", 5),
        ("c", 50),
        (None, 35),
        ("d", "-"),
    ]
    rows = [make_row(region=region, pm25value=value) for region, value in values]
    stale_row = make_row(region="a", collected=-23 - SECOND_IN_HOURS, pm25value=999)
    zone_by_region = {"a": "west", "b": "west", "d": "east"}
    zones_df = make_df(
        spark,
        [{"sidoname": r, "zone_name": z} for r, z in zone_by_region.items()],
        REGION_ZONES_SCHEMA,
    )
    result_df = ranking.zone_comparison(make_df(spark, [*rows, stale_row]), zones_df)
    assert collect_sorted(result_df) == [
        (None, 1, 3, 30, 25, 1.2),
        ("west", 2, 3, 20, 25, 0.8),
    ]


def test_coverage_counts_only_stations_with_non_null_region_and_name(spark):
    station_keys = [
        ("north", "A"),
        ("north", "A"),
        ("north", "A "),
        ("south", "A"),
        ("east", None),
    ]
    rows = [
        make_row(region=region, station=name, collected=24 - SECOND_IN_HOURS)
        for region, name in station_keys
    ]
    result_df = overview.coverage(
        make_df(spark, [*rows, make_row(region=None, collected=24)])
    )
    assert collect_tuples(result_df) == [(DAY, NEXT_DAY, 6, 2, 3, 3)]


def test_table_stats_include_duplicates_and_empty_tables(spark):
    tables = {
        "wide": make_df(spark, [make_row()] * 2),
        "narrow": make_df(spark, [], MANUAL_ROWS_SCHEMA),
    }
    assert collect_sorted(overview.table_stats(tables)) == [
        ("narrow", 0, 5),
        ("wide", 2, 29),
    ]


def test_region_counts_and_preview_break_ties_by_name(spark):
    station_keys = [
        ("b", "x"),
        (None, "a"),
        ("c", None),
        ("c", "z"),
        ("a", "y"),
        (None, "a"),
    ]
    snapshot_df = make_df(
        spark,
        [{"sidoname": r, "stationname": s} for r, s in station_keys],
        MANUAL_ROWS_SCHEMA,
    )
    assert collect_tuples(overview.region_counts(snapshot_df)) == [
        ("c", 2),
        ("a", 1),
        ("b", 1),
    ]
    preview_rows = collect_tuples(
        overview.preview(snapshot_df), "sidoname", "stationname"
    )
    assert preview_rows == [
        ("a", "y"),
        ("b", "x"),
        ("c", "z"),
        ("c", None),
        (None, "a"),
    ]


def test_publish_overwrites_only_affected_partitions(spark, tmp_path):
    def get_first_partition_mtimes():
        return {
            f: f.stat().st_mtime_ns
            for f in (tmp_path / f"collected_date={DAY}").iterdir()
        }

    archive = DatedArchive(spark, tmp_path)
    archive.publish(
        make_df(
            spark,
            [
                make_row(collected=24 - SECOND_IN_HOURS),
                make_row(station="old", collected=24),
            ],
        )
    )
    mtimes_before = get_first_partition_mtimes()
    archive.publish(make_df(spark, [make_row(station="new", collected=30)] * 2))
    actual_rows = collect_sorted(archive.read(), "collected_date", "stationname")
    assert actual_rows == [(DAY, "A"), (NEXT_DAY, "new"), (NEXT_DAY, "new")]
    assert get_first_partition_mtimes() == mtimes_before


def test_union_by_name_allows_missing_columns_and_keeps_duplicates(spark):
    wide_df = spark.sql("SELECT 'A' name, '1' pm10, '2' pm25")
    narrow_df = spark.sql("SELECT '3' PM25, 'B' name")
    result_df = cleaning.union_snapshots(wide_df, narrow_df, narrow_df)
    assert collect_sorted(result_df) == [
        ("A", "1", "2"),
        ("B", None, "3"),
        ("B", None, "3"),
    ]


def test_pollutant_values_keep_rows_without_numeric_values(spark, tmp_path):
    rows = [
        make_row(
            collected=168,
            so2value="1e-3",
            covalue=" .5 ",
            pm10value="-7",
            pm25value="12d",
        ),
        make_row(collected=0, pm25value="-"),
        make_row(collected=-SECOND_IN_HOURS, pm25value=1),
    ]
    result_df = analysis.pollutant_values(
        spark, write_tables(tmp_path, {"measurements": rows})
    )
    assert collect_sorted(result_df, "so2", "co", "pm10", "pm25") == [
        (None,) * 4,
        (0.001, 0.5, -7, None),
    ]


def test_spike_starts_at_exactly_three_times_baseline_and_ends_at_missing_hour(spark):
    pm10_by_hour = {0: 10.05, 1: 30.14, 2: 30.15, 3: 50, 4: 50, 6: 40, 24: 31, 25: 31}
    rows = [make_row(hour, pm10value=value) for hour, value in pm10_by_hour.items()]
    assert collect_sorted(trends.region_spike_onset(make_df(spark, rows))) == [
        ("north", at(2), at(4), 3, 50, at(3)),
        ("north", at(6), at(6), 1, 40, at(6)),
        ("north", at(24), at(24), 1, 31, at(24)),
    ]


def test_diurnal_profile_aggregates_across_days_and_skips_non_numeric_values(spark):
    rows = [
        make_row(2, o3value=1),
        make_row(26.5, o3value=4, pm10value="-"),
        make_row(datatime="?", o3value=9),
    ]
    result_df = trends.diurnal_profile(
        make_df(spark, [*rows, make_row(23, mangname="m", covalue=2)])
    )
    assert collect_sorted(result_df) == [
        (None, 2, "o3", 2, 2.5, 4),
        ("m", 23, "co", 1, 2, 2),
    ]


def test_bad_grade_share_excludes_ungraded_rows(spark):
    rows = [
        make_row(pm25grade=grade, pm10grade1h=4)
        for grade in (1, "2.0", 3, 4, 4, 9, 2.5, None)
    ]
    result_df = trends.pollutant_grade_shares(make_df(spark, rows))
    assert result_df.count() == 7
    assert collect_sorted(result_df.filter("measure LIKE 'pm%'")) == [
        (DAY, "north", "pm10", 0, 0, 0, 0, 8, None),
        (DAY, "north", "pm25", 1, 1, 1, 2, 3, 0.6),
    ]


def test_region_correlation_uses_pairwise_complete_rows_per_day(spark):
    values = [(1, 1, 7, 5), (2, 3, 7, "-"), (3, 2, 7, 1)]
    rows = [
        make_row(pm10value=pm10, pm25value=pm25, so2value=so2, covalue=co)
        for pm10, pm25, so2, co in values
    ]
    result_df = correlation.region_correlation(
        make_df(spark, [*rows, make_row(30, pm10value=1, pm25value=9)])
    )
    pair_stats = {(day, x, y): (r, n) for _, day, x, y, r, n in result_df.collect()}
    assert len(pair_stats) == 30
    assert pair_stats[DAY, "pm10", "pm25"] == (0.5, 3) and pair_stats[
        DAY, "co", "pm10"
    ] == (-1, 2)
    assert pair_stats[DAY, "pm10", "so2"] == (None, 3) and pair_stats[
        NEXT_DAY, "pm10", "pm25"
    ] == (None, 1)


def test_column_profile_assigns_each_value_to_one_category(spark):
    values = [None, "", " ", " - ", "7", "7", " -1e1", "NaN", "😀" * 6]
    result_df = table_quality.column_profile(
        make_df(spark, [make_row(covalue=value) for value in values])
    )
    assert collect_sorted(result_df.filter("column_name IN ('coflag', 'covalue')")) == [
        ("coflag", 9, 0, 0, 0, 0, 0, None, None, None),
        ("covalue", 1, 2, 1, 3, 2, 7, 6, -10, 7),
    ]


def test_calendar_distinguishes_reruns_from_duplicate_loads(spark):
    rows = [
        *[make_row(collected=1)] * 3,
        make_row(collected=3),
        make_row(collected=4 - SECOND_IN_HOURS),
    ]
    assert collect_tuples(table_quality.collection_calendar(make_df(spark, rows))) == [
        (at(1), 1, 3, 2, "single"),
        (at(2), 0, 0, 0, "missed"),
        (at(3), 2, 2, 0, "rerun"),
    ]


def test_reading_lag_rounds_down_to_whole_hours(spark):
    rows = [
        make_row(5, collected=hour)
        for hour in (5 - SECOND_IN_HOURS, 6 - SECOND_IN_HOURS, 6, 6.9)
    ]
    result_df = table_quality.reading_lag(
        make_df(spark, [*rows, make_row(datatime=None)])
    )
    lags = collect_sorted(result_df, "lag_hours", "n", "share")
    assert lags == [(None, 1, 0.2), (-1, 1, 0.2), (0, 1, 0.2), (1, 2, 0.4)]


def test_reconciliation_matches_rows_one_to_one_by_numeric_value(spark):
    hourly_rows = [
        *[make_row(pm25value=23)] * 3,
        make_row(station=None, o3value="-"),
        make_row(1),
    ]
    daily_rows = [
        make_row(pm25value="23.0"),
        make_row(station=None),
        make_row(station="A ", pm25value=23),
        make_row(2),
    ]
    result_df = table_quality.table_reconciliation(
        make_df(spark, hourly_rows), make_df(spark, daily_rows)
    )
    assert collect_sorted(result_df) == [
        (at(1), 4, 3, 2, 2, 1),
        (at(2), 1, 0, 0, 1, 0),
        (at(3), 0, 1, 0, 0, 1),
    ]


def test_staged_file_is_late_only_after_nightly_run(spark):
    full_day_files = {f"{DAY}/data_{DAY}_{hour:02}.csv": "" for hour in range(24)}
    later_paths = [
        "2025-04-01/a.csv.tmp",
        "2025-04-02/data_2025-04-02_23.csv",
        f"{DAY}/again.csv",
    ]
    later_paths += [
        "2025-04-02/data_2025-04-02_24.csv",
        "2025-04-02/data_2025-04-01_05.csv",
    ]
    later_df = make_staged_files(
        spark, dict.fromkeys(later_paths, ""), landed=25 + SECOND_IN_HOURS
    )
    assert collect_tuples(
        input_quality.check_staged_days(
            make_staged_files(spark, full_day_files, 25).union(later_df)
        )
    ) == [
        (DAY, 25, 0, 24, 1, "complete", True),
        (NEXT_DAY, 0, 0, 0, 0, "missing", False),
        (date(2025, 4, 1), 0, 1, 0, 0, "no_csv", False),
        (date(2025, 4, 2), 3, 0, 1, 0, "partial", True),
    ]


def test_completeness_expects_station_only_between_its_first_and_last_collection(spark):
    station_a_rows = [make_row(1, o3value=1, o3flag="b")] * 3 + [
        make_row(3, o3flag=" a "),
        make_row(4, o3flag="-"),
    ]
    station_b_rows = [make_row(hour, "B") for hour in range(6)]
    result_df = stations.station_completeness(
        make_df(spark, station_a_rows + station_b_rows)
    )
    ozone_df = result_df.filter("stationname = 'A' AND pollutant = 'o3'")
    assert collect_tuples(ozone_df) == [("north", "A", "o3", 4, 1, 0.25, 2, "a")]


def test_rolling_mean_uses_latest_revisions_over_24_hour_window(spark):
    rows = [make_row(0, pm25value=99), make_row(0, collected=5, pm25value=10)]
    rows += [
        make_row(23, pm25value=20),
        make_row(24, pm25value=60),
        make_row(25, pm25value="-"),
    ]
    result_df = series.rolling_24h_means(make_df(spark, rows))
    assert collect_sorted(result_df, "hour", "value", "mean_24h", "hours") == [
        (at(0), 10, 10, 1),
        (at(23), 20, 15, 2),
        (at(24), 60, 40, 2),
    ]


def test_grade_transitions_do_not_span_ungraded_hours(spark):
    grades = [(0, 1), (1, 1), (2, "1.0"), (3, 1), (3, 2), (4, 9), (5, 4), (6, 3)]
    result_df = series.grade_transitions(
        make_df(spark, [make_row(h, khaigrade=g) for h, g in grades])
    )
    assert collect_sorted(result_df) == [
        ("north", 1, 1, 2, approx(2 / 3)),
        ("north", 1, 2, 1, approx(1 / 3)),
        ("north", 4, 3, 1, 1),
    ]


def test_daily_rollup_averages_hourly_values_not_group_means(spark):
    rows = [
        make_row(0, pm25value=35),
        make_row(23, pm25value=36),
        make_row(1, "B", pm25value=1),
    ]
    result_df = series.daily_rollup(
        make_df(spark, [*rows * 2, make_row(region="south", pm25value=8)])
    )
    assert collect_sorted(result_df) == [
        (DAY, "nation", None, None, 3, 4, 20, 36, 1),
        (DAY, "region", "north", None, 2, 3, 24, 36, 1),
        (DAY, "region", "south", None, 1, 1, 8, 8, 0),
        (DAY, "station", "north", "A", 1, 2, 35.5, 36, 1),
        (DAY, "station", "north", "B", 1, 1, 1, 1, 0),
        (DAY, "station", "south", "A", 1, 1, 8, 8, 0),
    ]
