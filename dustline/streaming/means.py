"""Streaming windowed means. Output tables include partial results for open windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from dustline.functions.clock import as_wall_clock, from_hour_index, to_hour_index
from dustline.functions.stats import (
    partial_mean_aggregates,
    merge_partial_means,
    reported_mean,
    reported_mean_from_parts,
)
from dustline.operators.cleaning import with_readings
from dustline.schema import PARTICULATES, build_schema
from dustline.session import cached
from dustline.sources import files
from dustline.sources.tables import PartitionedTable
from dustline.streaming.lateness import filter_and_watermark
from dustline.streaming.runner import start_stream

_WINDOW_HOURS = 24

_TREND_SCHEMA = build_schema(
    hour=TimestampNTZType(),
    avg_pm10=DoubleType(),
    avg_pm25=DoubleType(),
    n=LongType(),
    day=DateType(),
)
_REGION_WINDOWS_SCHEMA = build_schema(
    window_start=TimestampNTZType(),
    window_end=TimestampNTZType(),
    sidoname=StringType(),
    avg_pm25=DoubleType(),
    n=LongType(),
    day=DateType(),
)


def trend_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the output table of ``start_hourly_trend``."""
    return PartitionedTable(spark, location, _TREND_SCHEMA, "day")


def start_hourly_trend(
    measurements: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain nationwide mean PM10 and PM2.5 per event-time hour, updated as late data arrives."""
    updates_df = (
        with_readings(
            filter_and_watermark(measurements), ["event_instant"], PARTICULATES
        )
        .groupBy(F.window("event_instant", "1 hour"))
        .agg(*map(reported_mean, PARTICULATES), F.count("*").alias("n"))
        .withColumn("hour", as_wall_clock(F.col("window.start")))
        .withColumn("day", F.to_date("hour"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        trend_table(batch_df.sparkSession, output).upsert(batch_df, ["hour"])

    return start_stream(updates_df, write_batch, checkpoint, every)


def region_windows_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the output table of ``start_region_means``."""
    return PartitionedTable(spark, location, _REGION_WINDOWS_SCHEMA, "day")


def _with_neighbour_days(days_df: DataFrame, offset: int) -> DataFrame:
    return days_df.select(
        F.explode(F.array("day", F.date_add("day", offset))).alias("day")
    )


def _aggregate_sliding_windows(hourly_sums_df: DataFrame) -> DataFrame:
    """Aggregate hourly sums per region into 24-hour sliding windows."""
    start_hour = F.col("start")
    return (
        hourly_sums_df.withColumn(
            "start", F.explode(F.sequence(F.col("hour") - (_WINDOW_HOURS - 1), "hour"))
        )
        .groupBy("start", "sidoname")
        .agg(*merge_partial_means("pm25"), F.sum("n").alias("n"))
        .select(
            from_hour_index(start_hour).alias("window_start"),
            from_hour_index(start_hour + _WINDOW_HOURS).alias("window_end"),
            "sidoname",
            reported_mean_from_parts("pm25"),
            "n",
            F.to_date(from_hour_index(start_hour)).alias("day"),
        )
    )


def start_region_means(
    measurements: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain mean PM2.5 per region over 24-hour collection-time windows that slide hourly.

    A built-in sliding window would replicate every row 24 times. Instead, each micro-batch stores
    hourly partial sums in the checkpoint directory, and the affected windows are recomputed from
    those. A replay overwrites its own sums. There is no watermark, so late data is never dropped.
    """
    sums_location = files.join(checkpoint, "hourly_sums")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        hour = to_hour_index(F.col("collected_at")).alias("hour")
        batch_sums_df = (
            with_readings(batch_df, ["sidoname", hour], ["pm25"])
            .groupBy("hour", "sidoname")
            .agg(*partial_mean_aggregates("pm25"), F.count("*").alias("n"))
            .withColumns(
                {
                    "day": F.to_date(from_hour_index(F.col("hour"))),
                    "batch": F.lit(batch_id),
                }
            )
        )
        sums_table = PartitionedTable(
            spark, sums_location, batch_sums_df.schema, "day", "batch"
        )
        with cached(batch_sums_df):
            sums_table.replace(batch_sums_df)
            start_days_df = _with_neighbour_days(batch_sums_df, -1).distinct()
            windows_df = _aggregate_sliding_windows(
                sums_table.partitions_of(_with_neighbour_days(start_days_df, 1))
            )
            region_windows_table(spark, output).replace(
                windows_df.join(start_days_df, "day", "semi")
            )

    non_null_df = measurements.filter("pm25value IS NOT NULL")
    projected_df = non_null_df.select("sidoname", "pm25value", "collected_at")
    return start_stream(projected_df, write_batch, checkpoint, every)
