"""Single-step conversions between XML payloads, CSV folders and catalog tables."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.functions.clock import KEY_FORMATS, format_time_key
from dustline.operators import cleaning
from dustline.plans.loads import MANUAL_LOAD_TIME
from dustline.schema import MANUAL_COLUMNS, MANUAL_ROWS_SCHEMA, MEASUREMENT_COLUMNS
from dustline.session import repartition_for_parsing
from dustline.sources import csv_texts, feed, files
from dustline.sources.csv_files import export_csv, read_csv
from dustline.sources.staging import DayFolders
from dustline.sources.tables import (
    append_to_catalog,
    read_measurements,
    read_responses,
    read_table,
)
from dustline.sources.workspace import Workspace

log = logging.getLogger(__name__)


def xml_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract five selected fields from every valid item in the XML payloads."""
    responses = read_responses(spark, data_dir)
    return feed.measurement_rows(
        feed.parse_responses(responses, feed.item_schema(MANUAL_COLUMNS))
    )


def day_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the staged files into day folders and read the CSVs, resolving columns by name."""
    staging_path = Workspace(spark, "folders").path("staging")
    staged_df = repartition_for_parsing(read_table(spark, data_dir, "staged_files"))
    files.write_texts(csv_texts.filter_day_files(staged_df), staging_path)
    staging = DayFolders(spark, staging_path)
    valid_df = csv_texts.valid_records(staging.records(staging.csv_days()))
    return valid_df.select("folder_date", *MEASUREMENT_COLUMNS)


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily table to CSV and return each column's inferred type and non-null count."""
    export_path = Workspace(spark, "export").path("export")
    export_csv(read_table(spark, data_dir, "daily_measurements"), export_path)
    inferred_df = read_csv(spark, export_path)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("inferred_type"),
            F.count(name).alias("filled_rows"),
        )
        for name, dtype in inferred_df.dtypes
    ]
    return inferred_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily table with the five-column manual snapshots by column name."""
    table_names = ("daily_measurements", "manual_rows")
    return cleaning.union_snapshots(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the daily table, then timestamped manual rows from CSV, to a new catalog table."""
    workspace = Workspace(spark, "catalog")
    name = f"measurements_{uuid.uuid4().hex}"
    export_csv(read_table(spark, data_dir, "manual_rows"), workspace.path("export"))
    manual_df = read_csv(spark, workspace.path("export"), MANUAL_ROWS_SCHEMA)
    try:
        daily_df = read_table(spark, data_dir, "daily_measurements")
        append_to_catalog(daily_df, name, workspace.path("table"))
        row_count = append_to_catalog(
            cleaning.with_collection_time(manual_df, MANUAL_LOAD_TIME), name
        )
        log.info("%s now holds %d rows", name, row_count)
        return spark.table(name)
    finally:
        # The table is external, so dropping it cleans up the catalog but keeps the data files.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def collection_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per collection and add the time keys used in CSV, file names and day folders."""
    counts = (
        read_measurements(spark, data_dir)
        .groupBy("collected_at")
        .agg(F.count("*").alias("n"))
    )
    keys = [
        format_time_key(F.col("collected_at"), unit).alias(f"{unit}_key")
        for unit in KEY_FORMATS
    ]
    return counts.select("collected_at", *keys, "n")
