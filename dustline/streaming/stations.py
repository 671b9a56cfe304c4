"""Stateful streaming jobs keyed by station. Collections must arrive complete and in time order.

All three jobs aggregate before the shuffle, so a hot key contributes only one row per task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from dustline.functions.clock import as_wall_clock
from dustline.functions.labels import MODERATE_HIGH
from dustline.functions.parsing import event_time, number
from dustline.operators.cleaning import union_snapshots, with_readings
from dustline.operators.selection import STATION_KEY, with_station_key
from dustline.schema import PARTICULATES, STATION_COLUMNS, build_schema, string_schema
from dustline.session import cached
from dustline.sources import files
from dustline.sources.tables import AppendTable, PartitionedTable
from dustline.streaming.lateness import filter_and_watermark
from dustline.streaming.runner import build_load_id, start_stream

_STATION = string_schema(STATION_COLUMNS)
_TIME = TimestampNTZType()
_READINGS_SCHEMA = build_schema(
    _STATION, event_time=_TIME, pm25=DoubleType(), pm10=DoubleType(), collected_at=_TIME
)
_STATUS_SCHEMA = build_schema(
    _STATION,
    first_seen=_TIME,
    last_seen=_TIME,
    event_time=_TIME,
    pm25=DoubleType(),
    bucket=IntegerType(),
)
_ALERTS_SCHEMA = build_schema(
    _STATION, collected_at=_TIME, kind=StringType(), pm25=DoubleType()
)
_LAST_VALUES_SCHEMA = build_schema(
    _STATION, collected_at=_TIME, pm25=DoubleType(), slot=IntegerType()
)
_STATUS_BUCKETS = 8


def first_readings_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the output table of ``start_dedup``."""
    return AppendTable(spark, location, _READINGS_SCHEMA)


def start_dedup(
    measurements: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate readings, keeping the first collected. Break ties by highest PM2.5, then PM10.

    ``dropDuplicates`` would keep an arbitrary duplicate. An aggregation selects the row
    deterministically and emits it only in the micro-batch where its key first appears. The
    watermark evicts state for readings that are too old to recur.
    """
    dedup_keys = [*STATION_KEY, "event_instant"]
    watermarked_df = filter_and_watermark(with_station_key(measurements))
    sort_key = F.expr(
        "struct(collected_at, isnull(pm25), -pm25, isnull(pm10), -pm10, pm25, pm10)"
    )
    updates_df = (
        with_readings(watermarked_df, [*dedup_keys, "collected_at"], PARTICULATES)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedup_keys)
        .agg(
            F.min(sort_key).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .withColumn("event_time", as_wall_clock(F.col("event_instant")))
        .select(
            *STATION_COLUMNS,
            "event_time",
            "first.pm25",
            "first.pm10",
            "first.collected_at"
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table = first_readings_table(batch_df.sparkSession, output)
        readings_table.append(batch_df, build_load_id(checkpoint, batch_id))

    return start_stream(updates_df, write_batch, checkpoint, every, large_state=True)


def status_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the output table of ``start_station_status``."""
    return PartitionedTable(spark, location, _STATUS_SCHEMA, "bucket")


def start_station_status(
    measurements: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per station with its first-seen time, last-seen time and latest PM2.5.

    The latest reading is chosen by event time, so a stale reading never replaces a newer one.
    Values with an event time later than their collection time are ignored.
    """
    columns = [*STATION_KEY, "collected_at", event_time().alias("event_time")]
    is_valid = F.expr("pm25 IS NOT NULL AND event_time <= collected_at")
    updates_df = (
        with_readings(with_station_key(measurements), columns, ["pm25"])
        .groupBy(*STATION_KEY)
        .agg(
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
            F.max(
                F.when(is_valid, F.struct("event_time", "collected_at", "pm25"))
            ).alias("newest"),
        )
        .select(
            *STATION_COLUMNS,
            "first_seen",
            "last_seen",
            "newest.event_time",
            "newest.pm25"
        )
        .withColumn("bucket", F.pmod(F.hash(*STATION_COLUMNS), F.lit(_STATUS_BUCKETS)))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Repartition because the aggregation sorts the micro-batch, which Spark 4.1 then fails to cache.
        status_table(batch_df.sparkSession, output).upsert(
            batch_df.repartition(*STATION_COLUMNS), STATION_COLUMNS
        )

    return start_stream(updates_df, write_batch, checkpoint, every, large_state=True)


def alerts_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the output table of ``start_band_alerts``."""
    return AppendTable(spark, location, _ALERTS_SCHEMA)


def _detect_threshold_crossings(
    batch_df: DataFrame, previous_state_df: DataFrame, limit: float
) -> DataFrame:
    """Return readings that cross ``limit``, labelled by ``kind``, plus each station's last value."""
    readings_df = (
        with_station_key(batch_df)
        .groupBy(*STATION_COLUMNS, "collected_at")
        .agg(F.max(number("pm25value")).alias("pm25"))
        .filter("pm25 IS NOT NULL")
    )
    combined_df = union_snapshots(
        previous_state_df.withColumn("is_new", F.lit(False)),
        readings_df.withColumn("is_new", F.lit(True)),
    )
    station_window = Window.partitionBy(*STATION_COLUMNS).orderBy(
        "is_new", "collected_at"
    )
    exceeds_limit = F.col("pm25") > limit
    is_crossing = F.col("is_new") & (
        exceeds_limit != F.lag(exceeds_limit, 1, False).over(station_window)
    )
    derived_columns = {
        "kind": F.when(
            is_crossing, F.when(exceeds_limit, "raised").otherwise("cleared")
        ),
        "is_last": F.lead("pm25").over(station_window).isNull(),
    }
    return combined_df.withColumns(derived_columns).filter(
        "kind IS NOT NULL OR is_last"
    )


def start_band_alerts(
    measurements: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    limit: float = MODERATE_HIGH,
) -> StreamingQuery:
    """Emit ``raised`` when a station's PM2.5 exceeds ``limit`` and ``cleared`` when it recovers.

    Each station's last value is stored in a state table in the checkpoint directory. Micro-batches
    alternate between two ``slot`` partitions, so a replayed batch can still read the prior state.
    """
    state_location = files.join(checkpoint, "last_values")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state_table = PartitionedTable(
            spark, state_location, _LAST_VALUES_SCHEMA, "slot"
        )
        previous_state_df = state_table.read().filter(
            F.col("slot") == (batch_id - 1) % 2
        )
        with cached(
            _detect_threshold_crossings(batch_df, previous_state_df, limit)
        ) as flagged_df:
            alerts_df = flagged_df.filter("kind IS NOT NULL")
            alerts_table(spark, output).append(
                alerts_df, build_load_id(checkpoint, batch_id)
            )
            state_table.replace(
                flagged_df.filter("is_last").withColumn("slot", F.lit(batch_id % 2))
            )

    return start_stream(measurements, write_batch, checkpoint, every)
