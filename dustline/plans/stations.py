"""Station-level and reading-level queries, run with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from dustline.operators import readings, series, stations
from dustline.sources.tables import read_measurements


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the latest version of each."""
    return readings.deduplicate_readings(read_measurements(spark, data_dir))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that the feed revised after first publishing them."""
    return readings.reading_revisions(read_measurements(spark, data_dir))


def station_network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monitoring network membership periods."""
    return stations.station_network_history(read_measurements(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's data completeness and most frequent flag."""
    return stations.station_completeness(read_measurements(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station reported no data."""
    return stations.station_outages(read_measurements(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find particulate sensors that reported a constant value for at least six hours."""
    return series.stuck_sensors(read_measurements(spark, data_dir))


def station_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each station's PM2.5 is an outlier within its region."""
    return series.station_outliers(read_measurements(spark, data_dir))


def rolling_24h_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour means of PM10 and PM2.5 per station."""
    return series.rolling_24h_means(read_measurements(spark, data_dir))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly PM2.5 with gaps of up to three hours interpolated."""
    return series.gap_fill(read_measurements(spark, data_dir))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each station's PM2.5 exceeded the moderate band."""
    return series.exceedance_episodes(read_measurements(spark, data_dir))


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise hour-to-hour composite grade transitions per region."""
    return series.grade_transitions(read_measurements(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily PM2.5 at the station, regional and national levels."""
    return series.daily_rollup(read_measurements(spark, data_dir))
