"""Data quality checks for the feed, the staging area and the loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from dustline.jobs.validation import validate_rows
from dustline.operators import cleaning, input_quality, overview, table_quality
from dustline.schema import STATION_COLUMNS
from dustline.session import repartition_for_parsing
from dustline.sources.tables import (
    open_table,
    read_measurements,
    read_responses,
    read_table,
    table_location,
)
from dustline.sources.workspace import Workspace


def typed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement table with numeric, grade and timestamp columns parsed."""
    return cleaning.parse_measurements(read_measurements(spark, data_dir))


def row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the measurements and return the quarantined rows with their failure reasons."""
    output_path = Workspace(spark, "validation").path("rows")
    quarantined_df = validate_rows(
        read_measurements(spark, data_dir), output_path
    ).quarantine
    return quarantined_df.select(
        *STATION_COLUMNS, "datatime", "collected_at", "reasons"
    )


def snapshot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five manually collected rows, ordered by station."""
    return overview.preview(read_table(spark, data_dir, "manual_rows"))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manually collected rows per region."""
    return overview.region_counts(read_table(spark, data_dir, "manual_rows"))


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each stored measurement table."""
    table_names = ("measurements", "daily_measurements", "manual_rows")
    tables = {
        name: open_table(spark, table_location(data_dir, name)) for name in table_names
    }
    return overview.table_stats(tables)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time range, rows, collections, regions and stations in the data."""
    return overview.coverage(read_measurements(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each feed column."""
    return table_quality.column_profile(read_measurements(spark, data_dir))


def collection_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, repeated and reloaded collections by hour."""
    return table_quality.collection_calendar(read_measurements(spark, data_dir))


def reading_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between measurement time and collection time per region."""
    return table_quality.reading_lag(read_measurements(spark, data_dir))


def table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly table with the daily table for each collection."""
    daily_df = read_table(spark, data_dir, "daily_measurements")
    return table_quality.table_reconciliation(
        read_measurements(spark, data_dir), daily_df
    )


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit feed responses for errors, malformed XML and truncated pages."""
    return input_quality.audit_responses(read_responses(spark, data_dir))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in the feed to detect schema drift."""
    return input_quality.detect_feed_field_drift(read_responses(spark, data_dir))


def staging_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staging area for missing, partial or late days."""
    return input_quality.check_staged_days(read_table(spark, data_dir, "staged_files"))


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns whose inferred type differs across a day's staged files."""
    return input_quality.detect_csv_type_drift(
        repartition_for_parsing(read_table(spark, data_dir, "staged_files"))
    )
