"""Gaps-and-islands aggregation of consecutive hours, for episodes, spikes and stuck sensors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.functions.clock import from_hour_index


def aggregate_consecutive_hours(
    hourly: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``first_hour``, ``last_hour``, ``hours`` and ``aggregates`` for each consecutive run.

    ``hourly`` must have at most one row per key and ``hour`` index, so window partition size is
    bounded by the time range rather than by the key's raw row count.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("hour"))
    return (
        hourly.withColumn("run", F.col("hour") - row_number)
        .groupBy(*keys, "run")
        .agg(
            from_hour_index(F.min("hour")).alias("first_hour"),
            from_hour_index(F.max("hour")).alias("last_hour"),
            F.count("*").alias("hours"),
            *aggregates,
        )
        .drop("run")
    )


def peak_hour(measure: str) -> Column:
    """Build the ``peak_hour`` aggregate: the earliest hour in which ``measure`` is highest."""
    return from_hour_index(F.min_by("hour", F.struct(-F.col(measure), "hour"))).alias(
        "peak_hour"
    )
