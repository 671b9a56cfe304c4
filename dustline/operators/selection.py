"""Filters on collection time, region and station that support predicate pushdown."""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.functions.clock import wall_clock_literal
from dustline.schema import STATION_COLUMNS

DAY = timedelta(hours=24)
WEEK = timedelta(days=7)

# Grouping and sort key for stations. The leading hash avoids most comparisons of the long names,
# which nearly halves sort time. The names remain in the key, so hash collisions are harmless.
STATION_KEY = ("station_hash", *STATION_COLUMNS)


def _list_partition_dates(measurements: DataFrame) -> list[str]:
    """Return the ``collected_date`` partition values from Spark's file listing, newest first."""
    if "collected_date" not in measurements.columns:
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of one call per path.
    array_to_string = (
        measurements.sparkSession._jvm.org.apache.hadoop.util.StringUtils.arrayToString
    )
    paths = array_to_string(measurements._jdf.inputFiles())
    return sorted(
        set(re.findall(r"/collected_date=(\d{4}-\d\d-\d\d)/", paths)), reverse=True
    )


def _latest_collection_candidates(
    measurements: DataFrame, count: int, distinct: bool
) -> DataFrame:
    """Return a superset of the latest ``count`` values of ``collected_at``.

    In a table partitioned by ``collected_date`` they are nearly always in the newest partition.
    The search starts there and widens exponentially to avoid scanning the full history.
    """

    def select_timestamps(df: DataFrame) -> DataFrame:
        return (
            df.select("collected_at").distinct()
            if distinct
            else df.select("collected_at")
        )

    partition_dates = _list_partition_dates(measurements)
    num_partitions = 1
    while num_partitions < len(partition_dates):
        candidates = select_timestamps(
            measurements.filter(
                f"collected_date >= DATE '{partition_dates[num_partitions - 1]}'"
            )
        )
        if len(candidates.take(count)) == count:
            return candidates
        num_partitions *= 4
    return select_timestamps(measurements)


def latest_collection_time(measurements: DataFrame) -> Column:
    """Return the maximum ``collected_at`` as a scalar subquery."""
    return (
        _latest_collection_candidates(measurements, 1, False)
        .select(F.max("collected_at"))
        .scalar()
    )


def latest_n_start_time(
    measurements: DataFrame, count: int, distinct: bool = False
) -> Column:
    """Return a scalar subquery for the start of the latest ``count`` rows or ``distinct`` collections."""
    candidates = _latest_collection_candidates(measurements, count, distinct)
    return (
        candidates.orderBy(F.desc("collected_at"))
        .limit(count)
        .select(F.min("collected_at"))
        .scalar()
    )


def filter_collected_since(measurements: DataFrame, start: Column) -> DataFrame:
    """Return the rows collected at or after ``start``.

    Spark evaluates scalar subqueries before the scan, so the predicate can skip Parquet row groups.
    It also prunes partitions if the table is partitioned by ``collected_date``.
    """
    filtered = measurements.filter(F.col("collected_at") >= start)
    if "collected_date" in measurements.columns:
        return filtered.filter(F.col("collected_date") >= F.to_date(start))
    return filtered


def filter_lookback(
    measurements: DataFrame, lookback: timedelta, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows collected at or after ``as_of - lookback``, with no upper bound.

    ``as_of`` defaults to the latest collection time.
    """
    reference_time = (
        latest_collection_time(measurements)
        if as_of is None
        else wall_clock_literal(as_of)
    )
    return filter_collected_since(measurements, reference_time - F.lit(lookback))


def latest_snapshot(measurements: DataFrame) -> DataFrame:
    """Return the rows of the latest collection. Stations missing from it are not included."""
    return filter_collected_since(measurements, latest_collection_time(measurements))


def filter_by_region(measurements: DataFrame, region: str) -> DataFrame:
    """Return the rows whose region name exactly matches ``region``."""
    return measurements.filter(F.col("sidoname") == region)


def with_station_key(measurements: DataFrame) -> DataFrame:
    """Drop rows with a null region or station and add the hash column used in ``STATION_KEY``."""
    valid_rows = measurements.filter("sidoname IS NOT NULL AND stationname IS NOT NULL")
    return valid_rows.withColumn("station_hash", F.xxhash64(*STATION_COLUMNS))


def split_by_time(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` equal time intervals on ``column``, oldest first."""
    min_time, max_time = df.agg(F.min(column), F.max(column)).first()
    if min_time is None:
        return [df] * num_splits
    splits = []
    for index in range(1, num_splits):
        within_cutoff = F.col(column) <= wall_clock_literal(
            min_time + (max_time - min_time) * index / num_splits
        )
        splits.append(df.filter(within_cutoff))
        df = df.filter(~within_cutoff)
    return [*splits, df]
