"""Late-data filtering and watermarking."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.functions.clock import as_instant
from dustline.functions.parsing import event_time

MAX_LAG_HOURS = 24


def filter_and_watermark(
    measurements: DataFrame, max_lag_hours: int = MAX_LAG_HOURS
) -> DataFrame:
    """Keep rows measured within ``max_lag_hours`` of their collection time and add a watermark.

    Adds ``event_time`` and the watermark column ``event_instant``. Filtering first prevents a
    station whose clock is far ahead from advancing the watermark. One valid row can lead by the
    full lag while the next trails by as much, so the watermark delay exceeds twice the lag. As
    long as collections arrive in order, it only evicts state and never drops a valid row.
    """
    measured_at = F.col("event_time")
    collected_at = F.col("collected_at")
    max_lag = F.lit(timedelta(hours=max_lag_hours))
    return (
        measurements.withColumn("event_time", event_time())
        .filter(F.abs(measured_at - collected_at) <= max_lag)
        .withColumn("event_instant", as_instant(measured_at))
        .withWatermark("event_instant", f"{2 * max_lag_hours + 1} hours")
    )
