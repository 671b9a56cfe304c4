"""Compare each plan with its DuckDB reference query on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dustline.plans.catalog import all_plans
from dustline.plans.sql import duckdb_statements
from tests import messy_data
from tests.comparison import assert_same_result, connect_duckdb

PLANS = all_plans()
STATEMENTS = duckdb_statements()
SORTED_PLANS = {
    "correlation_matrix",
    "feed_to_ranking",
    "grade_distribution",
    "hourly_trend",
    "latest_region_means",
    "latest_rows",
    "peak_stations",
    "rank_pairs",
    "recent_region_profile",
    "region_counts",
    "region_ranking",
    "region_trend",
    "snapshot_preview",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_duckdb_reference(spark, sample_dir, messy_dir, empty_dir, name):
    def assert_matches_reference(data_dir):
        expected = connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
        try:
            assert_same_result(
                PLANS[name](spark, data_dir), expected, name in SORTED_PLANS
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_reference, [sample_dir, messy_dir, empty_dir]))


@pytest.mark.parametrize("name", sorted(PLANS.keys() - STATEMENTS.keys()))
def test_plan_without_reference_preserves_schema_on_empty_input(
    spark, messy_dir, empty_dir, name
):
    messy, empty = (
        PLANS[name](spark, data_dir).toArrow() for data_dir in (messy_dir, empty_dir)
    )
    assert messy.num_rows > 0
    assert (empty.schema.names, empty.schema.types) == (
        messy.schema.names,
        messy.schema.types,
    )


@pytest.mark.parametrize(
    "name",
    [
        "detect_spikes",
        "pm25_forecast",
        "pm25_regression",
        "pollutant_components",
        "pollutant_correlation",
        "similar_stations",
        "source_apportionment",
        "station_clusters",
    ],
)
def test_plan_tolerates_floating_point_overflow(spark, tmp_path, name):
    rows = messy_data.generate_tables()["measurements"]
    for row, value in zip(rows[::20], ["1.7e308", "1.7e308", "-1e300", "1e-320"] * 10):
        row.update(pm10value=value, pm25value=value, covalue=value)
    PLANS[name](
        spark, messy_data.write_tables(tmp_path, {"measurements": rows})
    ).toArrow()
