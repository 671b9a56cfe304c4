"""Derived tables that are updated incrementally, by measurement date partition."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    TimestampNTZType,
)

from dustline.functions.parsing import event_time
from dustline.functions.stats import (
    mean_from_parts,
    partial_mean_aggregates,
    partial_mean_column_names,
)
from dustline.operators.cleaning import union_snapshots, with_readings
from dustline.operators.readings import READING_COLUMNS, deduplicate_readings
from dustline.schema import (
    PARTICULATES,
    POLLUTANTS,
    STATION_COLUMNS,
    build_schema,
    string_schema,
)
from dustline.session import cached, default_settings
from dustline.sources.layout import repartition_by_day, required_task_count
from dustline.sources.tables import PartitionedTable


def _should_upsert(incoming_time: Column, stored_time: Column) -> Column:
    """Return true if there is no stored collection time or the incoming one is later."""
    return stored_time.isNull() | (incoming_time > stored_time).eqNullSafe(True)


class ReadingBatch(NamedTuple):
    """Deduplicated readings that are ready to merge, with their row counts per day."""

    readings: DataFrame
    counts: Mapping[date, int]


class ReadingStore:
    """A table of deduplicated readings, partitioned by measurement date."""

    _SCHEMA = build_schema(
        string_schema(STATION_COLUMNS),
        event_time=TimestampNTZType(),
        **dict.fromkeys(POLLUTANTS, DoubleType()),
        collected_at=TimestampNTZType(),
        outcome=StringType(),
        event_date=DateType(),
    )

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartitionedTable(spark, location, self._SCHEMA, "event_date")

    @staticmethod
    def _readings(measurements: DataFrame) -> DataFrame:
        readings = deduplicate_readings(measurements, by_day=True)
        return readings.withColumn("event_date", F.to_date("event_time"))

    def build(self, measurements: DataFrame) -> None:
        """Run the initial load of the table."""
        self._table.recover()
        readings = self._readings(measurements).withColumn("outcome", F.lit("kept"))
        self._table.replace(readings, compact=False)

    @contextmanager
    def prepared(self, measurements: DataFrame) -> Iterator[ReadingBatch]:
        """Deduplicate ``measurements`` and cache the readings for reuse by merges in the block."""
        with cached(self._readings(measurements)) as readings:
            yield ReadingBatch(readings, self._table.rows_per_partition(readings))

    def merge(self, measurements: DataFrame | ReadingBatch) -> int:
        """Upsert new and more recently collected readings; return the number of changed rows.

        Only partitions with changes are rewritten, so repeating a merge writes nothing.
        """
        self._table.recover()
        is_prepared = isinstance(measurements, ReadingBatch)
        batch = (
            nullcontext(measurements) if is_prepared else self.prepared(measurements)
        )
        with batch as (incoming, counts):
            # Change detection shuffles only keys and timestamps; full rows are shuffled only for
            # the days that changed.
            changed_days = self._changed_days(incoming, counts)
            if changed_days:
                tasks_by_day = {
                    day.event_date: required_task_count(day.rows)
                    for day in changed_days
                }
                readings_to_merge = incoming.filter(
                    F.col("event_date").isin(*map(str, tasks_by_day))
                )
                self._table.rewrite(
                    self._merged(readings_to_merge, tasks_by_day), compact=False
                )
        return sum(day.changes for day in changed_days)

    def _changed_days(
        self, incoming: DataFrame, counts: Mapping[date, int]
    ) -> list[Row]:
        """Return the days a merge would change, with counts of ``changes`` and both sides' ``rows``."""
        stored = self._table.partitions(counts)
        # A task's hash table holds each incoming key twice. Stored rows are the probe side, streamed
        # at about one input split per task, so they do not need to be counted first.
        num_tasks = max(
            required_task_count(2 * sum(counts.values())),
            stored.rdd.getNumPartitions(),
            1,
        )
        # Partition by station and day: these groups compress well in a shuffle, and have at most one
        # reading per minute.
        old, new = (
            df.repartition(num_tasks, *STATION_COLUMNS, "event_date")
            for df in (stored, incoming)
        )
        old = old.withColumnRenamed("collected_at", "was").alias("old")
        new = new.withColumnRenamed("collected_at", "now").alias("new")
        joined = old.join(
            new.hint("shuffle_hash"), [*READING_COLUMNS, "event_date"], "full"
        )
        changed_event_time = F.when(
            _should_upsert(F.col("now"), F.col("was")), F.col("new.event_time")
        )
        daily_counts = joined.groupBy("event_date").agg(
            F.count(changed_event_time).alias("changes"),
            (F.count("old.event_time") + F.count("new.event_time")).alias("rows"),
        )
        # Without this setting, Spark reshuffles both sides by the full join key.
        co_partition_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        with default_settings(self._table.spark, co_partition_conf):
            return daily_counts.filter("changes > 0").collect()

    def _merged(
        self, incoming: DataFrame, tasks_by_day: Mapping[date, int]
    ) -> DataFrame:
        """Return the merged rows for the days in ``incoming``, repartitioned per ``tasks_by_day``."""
        stored = self._table.partitions_of(incoming).withColumn("is_new", F.lit(False))
        combined = union_snapshots(stored, incoming.withColumn("is_new", F.lit(True)))
        is_new = F.col("is_new")
        collected_at = F.col("collected_at")
        key_window = Window.partitionBy("event_time", *STATION_COLUMNS, "piece")
        stored_time, incoming_time = (
            F.max(F.when(side, collected_at)).over(key_window)
            for side in (~is_new, is_new)
        )
        use_incoming = F.bool_or(is_new).over(key_window) & _should_upsert(
            incoming_time, stored_time
        )
        outcome = F.when(~is_new, F.col("outcome")).when(
            stored_time.isNull(), "inserted"
        )
        merge_columns = {
            "outcome": outcome.otherwise("updated"),
            "survives": is_new == use_incoming,
        }
        repartitioned = repartition_by_day(
            combined, "event_date", READING_COLUMNS, tasks_by_day
        )
        return repartitioned.withColumns(merge_columns).filter("survives")

    def read(self) -> DataFrame:
        """Return all readings. ``outcome`` is ``kept`` unless a merge inserted or updated the row."""
        return self._table.rows()


class DailySummary:
    """Counts and particulate means per measurement day and region, supporting late-arriving data.

    Rows store partial aggregates, so new measurements are merged without rereading older ones.
    Each row also tracks the row count from every batch, which makes merging a batch idempotent.
    """

    _SUMS = {
        name: data_type
        for measure in PARTICULATES
        for name, data_type in zip(
            partial_mean_column_names(measure), (DoubleType(), DoubleType(), LongType())
        )
    } | {"n": LongType()}
    _SCHEMA = build_schema(
        sidoname=StringType(),
        **_SUMS,
        max_pm25=DoubleType(),
        rows_by_batch=MapType(StringType(), LongType()),
        event_date=DateType(),
    )

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartitionedTable(spark, location, self._SCHEMA, "event_date")

    @staticmethod
    def _summarise(measurements: DataFrame, batch_id: str) -> DataFrame:
        keys = [F.to_date(event_time()).alias("event_date"), "sidoname"]
        return (
            with_readings(measurements, keys, PARTICULATES)
            .groupBy("event_date", "sidoname")
            .agg(
                *(
                    aggregate
                    for measure in PARTICULATES
                    for aggregate in partial_mean_aggregates(measure)
                ),
                F.count("event_date").alias("n"),
                F.max("pm25").alias("max_pm25"),
            )
            .filter("n > 0")
            .withColumn("rows_by_batch", F.create_map(F.lit(batch_id), "n"))
        )

    def fold(self, measurements: DataFrame, batch_id: str) -> None:
        """Merge ``measurements`` under ``batch_id``, rewriting only the affected date partitions."""
        self._table.recover()
        with cached(self._summarise(measurements, batch_id)) as incoming:
            join_condition = F.expr(
                "old.event_date = new.event_date AND old.sidoname <=> new.sidoname"
            )
            stored = self._table.partitions_of(incoming)
            joined = stored.alias("old").join(
                incoming.alias("new"), join_condition, "full"
            )
            merge_exprs = {
                "event_date": "coalesce(old.event_date, new.event_date)",
                "sidoname": "coalesce(old.sidoname, new.sidoname)",
                **{
                    name: f"nvl(old.{name}, 0) + nvl(new.{name}, 0)"
                    for name in self._SUMS
                },
                "max_pm25": "greatest(old.max_pm25, new.max_pm25)",
                "rows_by_batch": "map_concat(nvl(old.rows_by_batch, map()),"
                " nvl(new.rows_by_batch, map()))",
            }
            already_merged = F.map_contains_key("old.rows_by_batch", batch_id)
            columns = [
                F.when(already_merged, F.col(f"old.{name}"))
                .otherwise(F.expr(sql))
                .alias(name)
                for name, sql in merge_exprs.items()
            ]
            self._table.rewrite(joined.select(*columns))

    def read(self, batch_id: str) -> DataFrame:
        """Return the summary, with ``new_rows`` counting the rows contributed by ``batch_id``."""
        return self._table.read().select(
            "event_date",
            "sidoname",
            "n",
            F.coalesce(
                F.try_element_at("rows_by_batch", F.lit(batch_id)), F.lit(0)
            ).alias("new_rows"),
            *map(mean_from_parts, PARTICULATES),
            "max_pm25",
        )
