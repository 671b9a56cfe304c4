"""Standard reports and analytical queries, run with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from dustline.operators import charts, cleaning, correlation, overview, ranking, trends
from dustline.operators.selection import WEEK, filter_lookback
from dustline.sources.tables import read_measurements, read_table


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently collected rows."""
    return overview.latest_rows(read_measurements(spark, data_dir))


def latest_region_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-region means for the latest snapshot."""
    return overview.latest_region_means(read_measurements(spark, data_dir))


def region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Seoul's particulate levels and composite index for each collection."""
    return overview.region_trend(read_measurements(spark, data_dir))


def peak_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest recorded PM2.5."""
    return overview.peak_stations(read_measurements(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by region and composite grade in the latest snapshot."""
    return overview.grade_distribution(read_measurements(spark, data_dir))


def recent_region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Seoul's means for its last 24 collections."""
    return overview.recent_region_profile(read_measurements(spark, data_dir))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean PM2.5 over the last 24 hours."""
    return ranking.region_ranking(read_measurements(spark, data_dir))


def region_ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour region ranking as of each collection."""
    return ranking.region_ranking_history(read_measurements(spark, data_dir))


def classify_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each region's 24-hour PM2.5 relative to the moderate band."""
    return ranking.classify_band(read_measurements(spark, data_dir))


def region_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most polluted and two least polluted regions."""
    return ranking.region_extremes(read_measurements(spark, data_dir))


def zone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 24-hour PM2.5 in each zone (group of regions) with the national level."""
    zones_df = read_table(spark, data_dir, "region_zones")
    return ranking.zone_comparison(read_measurements(spark, data_dir), zones_df)


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate nationwide PM10 and PM2.5 by measurement hour over the last week."""
    return trends.hourly_trend(read_measurements(spark, data_dir))


def detect_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which national PM10 had tripled within a day."""
    return trends.detect_spikes(read_measurements(spark, data_dir))


def region_spike_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the onset, duration and peak of threefold PM10 spikes per region."""
    return trends.region_spike_onset(read_measurements(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's diurnal profile per monitoring network."""
    return trends.diurnal_profile(read_measurements(spark, data_dir))


def pollutant_grade_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pollutants were graded bad, by day and region."""
    return trends.pollutant_grade_shares(read_measurements(spark, data_dir))


def pollutant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's rows as six numeric pollutant columns for external analysis."""
    return cleaning.with_readings(
        filter_lookback(read_measurements(spark, data_dir), WEEK), []
    )


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day pollutant correlation matrix in long format."""
    return correlation.pollutant_correlation(read_measurements(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the seven-day pollutant correlations into a 6 x 6 matrix."""
    return correlation.pivot_to_matrix(pollutant_correlation(spark, data_dir))


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix as heatmap cells."""
    return charts.heatmap_cells(read_measurements(spark, data_dir))


def rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pollutant pairs by correlation strength."""
    return correlation.rank_pairs(read_measurements(spark, data_dir))


def region_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pollutant correlations by region and day."""
    return correlation.region_correlation(read_measurements(spark, data_dir))


def region_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM10 lead-lag relationships between regions, for lags of up to 12 hours."""
    return correlation.region_lag_correlation(read_measurements(spark, data_dir))
