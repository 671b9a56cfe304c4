"""End-to-end runs of the batch jobs. Each uses a new workspace and returns the output it wrote."""

import uuid
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.functions.clock import truncate_to_hour
from dustline.functions.parsing import number
from dustline.jobs import chain, manual, reports
from dustline.jobs.daily import ARCHIVED, LOADED, DailyCompaction
from dustline.jobs.derived import DailySummary, ReadingStore
from dustline.jobs.hourly import HourlyIngest
from dustline.jobs.maintenance import compact_table
from dustline.operators import overview
from dustline.operators.cleaning import union_snapshots
from dustline.operators.selection import (
    filter_collected_since,
    latest_collection_time,
    split_by_time,
)
from dustline.schema import MANUAL_ROWS_SCHEMA
from dustline.session import repartition_for_parsing
from dustline.sources import csv_texts, feed, files
from dustline.sources.layout import unsorted_writes
from dustline.sources.staging import HourlyStaging, PackedFileStaging
from dustline.sources.tables import (
    AppendTable,
    DatedArchive,
    read_measurements,
    read_responses,
    read_table,
    table_location,
)
from dustline.sources.workspace import Workspace

MANUAL_LOAD_TIME = datetime(2025, 4, 2, 18, 30)


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on all responses and return the new measurement table."""
    workspace = Workspace(spark, "hourly")
    job = HourlyIngest(spark, workspace.path("staging"), workspace.path("table"))
    job.run(read_responses(spark, data_dir))
    return job.table.rows()


def hourly_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the hourly job before a load, restart it twice and return control totals."""
    workspace = Workspace(spark, "hourly")
    responses = read_responses(spark, data_dir)

    def build_job() -> HourlyIngest:
        staging_path = workspace.path("staging")
        table_path = workspace.path("table")
        return HourlyIngest(spark, staging_path, table_path, merge_copies=True)

    earlier_df, later_df = split_by_time(responses, "collected_at", 2)
    interrupted_job = build_job()
    interrupted_job.run(earlier_df)
    interrupted_job.stage(later_df)

    build_job().run(responses)
    rerun_job = build_job()
    rerun_job.run(responses)
    return rerun_job.collection_totals()


def hourly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill history, load the last two hours in one run each and return per-collection totals."""
    workspace = Workspace(spark, "hourly")
    landing_path = workspace.path("landing")
    responses = read_table(spark, data_dir, "feed_responses")
    feed.land_by_hour(responses, landing_path)
    last_hour = (
        responses.agg(truncate_to_hour(F.max("collected_at"))).first()[0]
        or datetime.max
    )
    boundaries = [datetime.min, last_hour - timedelta(hours=1), last_hour, datetime.max]

    job = HourlyIngest(spark, workspace.path("staging"), workspace.path("table"))
    run_exprs = []
    for run_id, bounds in enumerate(pairwise(boundaries), start=1):
        time_range = feed.Span(*bounds)
        job.run(
            repartition_for_parsing(
                feed.read_stored_responses(spark, landing_path, time_range)
            )
        )
        run_stats = F.expr(
            f"struct({run_id} AS run, {job.table.total()}L AS table_rows)"
        )
        run_exprs.append(F.when(time_range.meets(F.col("collected_at")), run_stats))

    receipt_aggs = F.count("*").alias("responses"), F.count("reason").alias("unusable")
    load_aggs = F.count("*").alias("rows_loaded"), F.sum(number("pm25value")).alias(
        "pm25_sum"
    )
    receipt_totals = job.receipts().groupBy("collected_at").agg(*receipt_aggs)
    load_totals = job.table.read().groupBy("collected_at").agg(*load_aggs)
    totals = receipt_totals.join(load_totals, "collected_at", "left").fillna(
        0, "rows_loaded"
    )
    return totals.withColumn("of", F.coalesce(*run_exprs)).select(
        "collected_at", "of.run", *totals.columns[1:], "of.table_rows"
    )


def _build_daily_job(
    workspace: Workspace, staging: PackedFileStaging
) -> DailyCompaction:
    locations = map(workspace.path, ("archive", "table", "state"))
    return DailyCompaction(workspace.spark, staging, *locations)


def daily_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every staged day and return the updated daily table."""
    workspace = Workspace(spark, "daily")
    staging = PackedFileStaging(workspace, read_table(spark, data_dir, "staged_files"))
    job = _build_daily_job(workspace, staging)
    job.table.append(read_table(spark, data_dir, "daily_measurements"))
    job.run(staging.csv_days())
    return job.table.rows()


def daily_compaction_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the daily job after archiving and after loading, resume it and return daily totals."""
    workspace = Workspace(spark, "daily")
    staged_df = read_table(spark, data_dir, "staged_files")
    staging = PackedFileStaging(workspace, staged_df)
    days = staging.csv_days()

    _build_daily_job(workspace, staging).advance(days[:1], until=ARCHIVED)
    _build_daily_job(workspace, staging).advance(days[:1], until=LOADED)
    resumed_job = _build_daily_job(workspace, staging)
    resumed_job.run(days)

    csv_files = csv_texts.filter_day_files(staged_df).filter(csv_texts.is_csv())
    file_counts = csv_files.groupBy("folder_date").agg(F.count("*").alias("csv_files"))
    totals = file_counts.join(resumed_job.day_totals(), "folder_date", "left")
    return totals.fillna(0, ["archive_rows", "table_rows"])


def manual_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five fields of every response to CSV, load the export and return the new table."""
    workspace = Workspace(spark, "manual")
    responses = read_responses(spark, data_dir)
    manual.run_manual_ingest(
        responses, workspace.path("export"), workspace.path("table")
    )
    return AppendTable(spark, workspace.path("table"), MANUAL_ROWS_SCHEMA).rows()


def append_manual_rows(
    spark: SparkSession, data_dir: str, collected_at: datetime = MANUAL_LOAD_TIME
) -> DataFrame:
    """Return a copy of the measurement table with the manually collected rows appended."""
    table = AppendTable(spark, Workspace(spark, "manual").path("table"))
    table.append(read_measurements(spark, data_dir))
    manual.append_snapshot(
        read_table(spark, data_dir, "manual_rows"), table.location, collected_at
    )
    return table.rows()


def feed_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, archive and load the responses into the daily table, then rank the regions."""
    responses = read_responses(spark, data_dir)
    return chain.run_ranking_pipeline(responses, Workspace(spark, "chain").path())


def xml_item_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses to a landing folder as XML files and scan it for complete items."""
    landing_path = Workspace(spark, "landing").path("responses")
    feed.land_responses(read_responses(spark, data_dir), landing_path)
    return feed.scan_landed_items(spark, landing_path)


def hourly_staging_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each hour's first collection, overwrite with later ones and return the staged rows."""
    workspace = Workspace(spark, "staging")
    measurements = read_measurements(spark, data_dir)
    by_hour = measurements.groupBy(
        truncate_to_hour(F.col("collected_at")).alias("hour")
    )
    first_collections = workspace.store(
        by_hour.agg(F.min("collected_at").alias("collected_at"))
    )

    staging = HourlyStaging(spark, workspace.path("staging"))
    staging.write(measurements.join(first_collections, "collected_at", "left_semi"))
    staging.write_in_turn(
        measurements.join(first_collections, "collected_at", "left_anti")
    )
    return staging.read()


def archive_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the hourly table, publish the daily table over it twice and return the archive."""
    archive = DatedArchive(spark, Workspace(spark, "archive").path("archive"))
    archive.publish(read_measurements(spark, data_dir))
    daily_df = read_table(spark, data_dir, "daily_measurements")
    archive.publish(daily_df)
    archive.publish(daily_df)
    return archive.read()


def _write_hourly_files(measurements: DataFrame, workspace: Workspace) -> DatedArchive:
    """Simulate hourly appends by writing a date-partitioned table with separate files per hour."""
    spark = workspace.spark
    temp_path = workspace.path("hours")
    partition_cols = {
        "collected_date": F.to_date("collected_at"),
        "hour": F.hour("collected_at"),
    }
    with unsorted_writes(spark):
        measurements.withColumns(partition_cols).write.partitionBy(
            *partition_cols
        ).parquet(temp_path)
    filesystem, table_path = files.hadoop_path(spark, workspace.path("table"))
    _, pattern = files.hadoop_path(spark, files.join(temp_path, "*", "*", "*.parquet"))
    for index, status in enumerate(filesystem.globStatus(pattern)):
        source_path = status.getPath()
        date_partition, _, file_name = source_path.toString().split("/")[-3:]
        target_path = table_path.suffix(f"/{date_partition}/{index}-{file_name}")
        filesystem.mkdirs(target_path.getParent())
        if not filesystem.rename(source_path, target_path):
            raise OSError(f"could not move {source_path} into its day")
    workspace.discard("hours")
    return DatedArchive(spark, workspace.path("table"))


def table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write measurements as hourly files, compact all but the last day and return the table."""
    measurements = read_measurements(spark, data_dir)
    table = _write_hourly_files(measurements, Workspace(spark, "maintenance"))
    if last_day := measurements.agg(F.to_date(F.max("collected_at"))).first()[0]:
        compact_table(spark, table.location, first_unfinished=last_day)
    return table.rows()


def reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly table's deduplicated readings, then upsert the daily table twice."""
    store = ReadingStore(spark, Workspace(spark, "readings").path("readings"))
    store.build(read_measurements(spark, data_dir))
    daily_df = read_table(spark, data_dir, "daily_measurements")
    with store.prepared(daily_df) as batch:
        store.merge(batch)
        store.merge(batch)
    return store.read()


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all but the last collection day, then merge that day in incrementally."""
    measurements = read_measurements(spark, data_dir)
    last_day_start = F.to_date(latest_collection_time(measurements)).cast(
        "timestamp_ntz"
    )
    summary = DailySummary(spark, Workspace(spark, "summary").path("summary"))
    summary.fold(measurements.filter(F.col("collected_at") < last_day_start), "history")
    summary.fold(filter_collected_since(measurements, last_day_start), "latest")
    return summary.read("latest")


def _run_standard_reports(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, DataFrame]:
    view_name = f"{table}_{uuid.uuid4().hex}"
    read_table(spark, data_dir, table).createTempView(view_name)
    try:
        return reports.save_standard_reports(
            spark, view_name, Workspace(spark, "reports").path()
        )
    finally:
        spark.catalog.dropTempView(view_name)


def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard SQL reports on a named table and return each report's row count."""
    saved_reports = _run_standard_reports(spark, data_dir, "measurements")
    return overview.table_stats(saved_reports).selectExpr(
        "table_name AS report", "row_count"
    )


def sql_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard report script on the hourly and daily tables and unpivot the results."""
    return union_snapshots(
        *(
            reports.unpivot_report(report_df).select(
                F.lit(table).alias("table_name"),
                F.lit(report_name).alias("report"),
                "*",
            )
            for table in ("measurements", "daily_measurements")
            for report_name, report_df in _run_standard_reports(
                spark, data_dir, table
            ).items()
        )
    )


def chart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save data for the three charts as of the latest collection and return all data points."""
    as_of = read_measurements(spark, data_dir).agg(F.max("collected_at")).first()[0]
    table_path = table_location(data_dir, "measurements")
    output_path = Workspace(spark, "charts").path()
    chart_data = reports.save_chart_data(spark, table_path, output_path, as_of)
    return union_snapshots(
        *(
            points.select(F.lit(chart).alias("chart"), "*")
            for chart, points in chart_data.items()
        )
    )
