"""Streaming jobs, backfilled from a table with a stop and restart partway through."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dustline.schema import MEASUREMENT_COLUMNS, STATION_COLUMNS
from dustline.sources.tables import read_measurements, read_table
from dustline.sources.workspace import Workspace
from dustline.streaming import ingest, means, stations
from dustline.streaming.runner import backfill

_PARTICULATE_COLUMNS = ("datatime", "pm10value", "pm25value")


def _run_backfill(
    history_df: DataFrame,
    time_column: str,
    start: Callable[[DataFrame, str, str], StreamingQuery],
) -> str:
    """Run a streaming query over ``history_df`` in a new workspace and return its output path."""
    workspace = Workspace(history_df.sparkSession, "stream")
    output_path = workspace.path("output")
    checkpoint_path = workspace.path("checkpoint")
    backfill(
        workspace,
        history_df,
        time_column,
        lambda df: start(df, output_path, checkpoint_path),
    )
    return output_path


def _read_measurement_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_measurements(spark, data_dir).select(*columns, "collected_at")


def stream_ingest(
    spark: SparkSession, data_dir: str, retire: bool = False
) -> DataFrame:
    """Stream the responses into a new measurement table, then rerun with no new input.

    If ``retire`` is set, the landing files written by this run are archived once processed.
    """
    workspace = Workspace(spark, "stream")
    table_path, quarantine_path, checkpoint_path = map(
        workspace.path, ("table", "unusable", "checkpoint")
    )

    def start_query(responses: DataFrame) -> StreamingQuery:
        return ingest.start_ingest(
            responses, table_path, quarantine_path, checkpoint_path
        )

    history_df = read_table(spark, data_dir, "feed_responses")
    landing = backfill(
        workspace, history_df, "collected_at", start_query, retire=retire
    )
    start_query(landing.stream(retire)).awaitTermination()
    return ingest.ingested_table(spark, table_path).rows()


def stream_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged files into a daily archive in arrival order."""
    staged_df = read_table(spark, data_dir, "staged_files")
    archive_path = _run_backfill(staged_df, "landed_at", ingest.start_compaction)
    archive_df = ingest.compacted_archive(spark, archive_path).read()
    return archive_df.select("folder_date", *MEASUREMENT_COLUMNS)


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measurement stream into nationwide hourly means."""
    history_df = _read_measurement_columns(spark, data_dir, *_PARTICULATE_COLUMNS)
    output_path = _run_backfill(history_df, "collected_at", means.start_hourly_trend)
    return means.trend_table(spark, output_path).rows()


def stream_region_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the measurement stream into regional PM2.5 means over sliding 24-hour windows."""
    history_df = _read_measurement_columns(spark, data_dir, "sidoname", "pm25value")
    output_path = _run_backfill(history_df, "collected_at", means.start_region_means)
    return means.region_windows_table(spark, output_path).rows()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the measurement stream, keeping the first collected version of each reading."""
    history_df = _read_measurement_columns(
        spark, data_dir, *STATION_COLUMNS, *_PARTICULATE_COLUMNS
    )
    output_path = _run_backfill(history_df, "collected_at", stations.start_dedup)
    return stations.first_readings_table(spark, output_path).rows()


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's last-seen time and PM2.5 from the measurement stream."""
    history_df = _read_measurement_columns(
        spark, data_dir, *STATION_COLUMNS, "datatime", "pm25value"
    )
    output_path = _run_backfill(
        history_df, "collected_at", stations.start_station_status
    )
    return stations.status_table(spark, output_path).rows()


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts from the measurement stream when PM2.5 leaves or re-enters the moderate band."""
    history_df = _read_measurement_columns(
        spark, data_dir, *STATION_COLUMNS, "pm25value"
    )
    output_path = _run_backfill(history_df, "collected_at", stations.start_band_alerts)
    return stations.alerts_table(spark, output_path).rows()
