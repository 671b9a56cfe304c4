"""Approximate aggregations and ML models, run with their default parameters."""

import logging

from pyspark.sql import DataFrame, SparkSession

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
from dustline.sources.tables import PartitionedTable, read_measurements
from dustline.sources.workspace import Workspace

log = logging.getLogger(__name__)


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollutant's median and upper percentiles per region."""
    return sketches.approx_percentiles(read_measurements(spark, data_dir))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a station sketch per day and region, then read them back to estimate station counts."""
    location = Workspace(spark, "sketches").path("sketches")
    table = PartitionedTable(
        spark, location, sketches.STATION_SKETCHES_SCHEMA, "collected_date"
    )
    table.replace(sketches.station_sketches(read_measurements(spark, data_dir)))
    return sketches.station_counts(table.read())


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's approximate nearest neighbour in its region by diurnal profile."""
    return peers.similar_stations(read_measurements(spark, data_dir))


def station_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean PM2.5, adjusted for missing hours."""
    return adjustment.station_adjusted_means(read_measurements(spark, data_dir))


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by pollutant mix."""
    return clusters.station_clusters(read_measurements(spark, data_dir))


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the six pollutants."""
    return linear.pollutant_components(read_measurements(spark, data_dir))


def pm25_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress PM2.5 on the gaseous pollutants and report the fit per region."""
    return linear.pm25_regression(read_measurements(spark, data_dir))


def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour-ahead PM2.5 forecasts for the last day and log the test error."""
    backtest = forecast.backtest_pm25(read_measurements(spark, data_dir))
    log.info("PM2.5 forecast: %s", backtest.errors().asDict())
    return backtest.forecasts


def grade_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the composite grade for every row and log the test error."""
    estimates = grades.estimate_grades(read_measurements(spark, data_dir))
    log.info("grade estimate: %s", estimates.errors().asDict())
    return estimates.rows


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each region's daily PM10 and PM2.5 across learned source profiles."""
    measurements = read_measurements(spark, data_dir)
    return apportionment.apportion(
        measurements, apportionment.learn_profiles(measurements)
    )
