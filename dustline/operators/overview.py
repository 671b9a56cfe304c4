"""Standard reports: latest measurements, and summaries by region, by station and over time.

Each uses map-side aggregation or a top-k, so skew towards one region or collection does not
increase the amount of data shuffled for that key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.functions.labels import grade_label
from dustline.functions.parsing import whole_number
from dustline.functions.stats import reported_mean
from dustline.operators.cleaning import union_snapshots, with_readings
from dustline.operators.selection import (
    filter_collected_since,
    filter_by_region,
    latest_snapshot,
    latest_n_start_time,
)
from dustline.schema import DEFAULT_REGION, STATION_COLUMNS


def _means_by(
    df: DataFrame, key: str, measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    readings = with_readings(df, [key], measures)
    return readings.groupBy(key).agg(*map(reported_mean, measures), *extra_aggs)


def _station_sort_order(df: DataFrame) -> list[Column]:
    tiebreakers = [
        name for name in df.columns if name not in (*STATION_COLUMNS, "collected_at")
    ]
    return [F.asc_nulls_last(name) for name in (*STATION_COLUMNS, *tiebreakers)]


def latest_rows(measurements: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` raw rows, breaking ties by station, then the remaining columns.

    The cutoff is found by scanning only ``collected_at``, so the other 28 columns are read only
    for the matching collections.
    """
    start_time = latest_n_start_time(measurements, limit)
    sort_order = [F.desc("collected_at"), *_station_sort_order(measurements)]
    return (
        filter_collected_since(measurements, start_time)
        .orderBy(*sort_order)
        .limit(limit)
    )


def preview(snapshot: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of a snapshot, sorted by station, for quick inspection."""
    return snapshot.orderBy(*_station_sort_order(snapshot)).limit(limit)


def latest_region_means(measurements: DataFrame) -> DataFrame:
    """Return per-region means for the latest snapshot, highest PM2.5 first.

    ``n`` counts all of the region's rows in the snapshot, including offline stations.
    """
    measures = ("pm10", "pm25", "so2", "no2", "o3", "co", "khai")
    means = _means_by(
        latest_snapshot(measurements), "sidoname", measures, F.count("*").alias("n")
    )
    return means.orderBy(F.desc_nulls_last("avg_pm25"), F.asc_nulls_last("sidoname"))


def region_trend(measurements: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Return a region's mean PM2.5, PM10 and composite index per collection, oldest first."""
    region_rows = filter_by_region(measurements, region)
    return _means_by(region_rows, "collected_at", ("pm25", "pm10", "khai")).orderBy(
        "collected_at"
    )


def recent_region_profile(
    measurements: DataFrame, region: str = DEFAULT_REGION, num_collections: int = 24
) -> DataFrame:
    """Return a region's per-measure means in each of its last ``num_collections``, newest first."""
    region_rows = filter_by_region(measurements, region)
    start_time = latest_n_start_time(region_rows, num_collections, distinct=True)
    measures = ("pm25", "pm10", "no2", "o3", "so2", "co", "khai")
    means = _means_by(
        filter_collected_since(region_rows, start_time), "collected_at", measures
    )
    return means.orderBy(F.desc("collected_at")).limit(num_collections)


def peak_stations(measurements: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` stations by peak PM2.5. Pollutants may peak at different hours."""
    measures = ("pm25", "pm10", "no2", "o3")
    peaks = (
        with_readings(measurements, STATION_COLUMNS, measures)
        .groupBy(*STATION_COLUMNS)
        .agg(*(F.max(name).alias(f"max_{name}") for name in measures))
    )
    sort_order = [
        F.desc_nulls_last("max_pm25"),
        *map(F.asc_nulls_last, STATION_COLUMNS),
    ]
    return peaks.orderBy(*sort_order).limit(limit)


def grade_distribution(measurements: DataFrame) -> DataFrame:
    """Count the latest snapshot's rows per region and composite grade, and add the grade label."""
    graded = latest_snapshot(measurements).select(
        "sidoname", whole_number("khaigrade").alias("khaigrade")
    )
    counts = graded.groupBy("sidoname", "khaigrade").agg(F.count("*").alias("n"))
    label = grade_label(F.col("khaigrade")).alias("grade_label")
    return counts.select("sidoname", "khaigrade", label, "n").orderBy(
        "sidoname", "khaigrade"
    )


def region_counts(snapshot: DataFrame) -> DataFrame:
    """Count rows per non-null region, largest first, as a quick check of nationwide coverage."""
    counts = (
        snapshot.filter("sidoname IS NOT NULL")
        .groupBy("sidoname")
        .agg(F.count("*").alias("n"))
    )
    return counts.orderBy(F.desc("n"), "sidoname")


def table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts without reading any column data."""
    return union_snapshots(
        *(
            table.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(table.columns)).alias("column_count"),
            )
            for name, table in tables.items()
        )
    )


def coverage(measurements: DataFrame) -> DataFrame:
    """Return one row with the date range and exact row, collection, region and station counts.

    Collections and stations are counted in separate column-pruned scans. Three distinct counts
    in one aggregation would expand every input row into four.
    """
    collection_stats = (
        measurements.groupBy("collected_at")
        .count()
        .agg(
            F.to_date(F.min("collected_at")).alias("first_date"),
            F.to_date(F.max("collected_at")).alias("last_date"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count("*").alias("collections"),
        )
    )
    station_stats = (
        measurements.filter("sidoname IS NOT NULL")
        .groupBy("sidoname")
        .agg(F.count_distinct("stationname").alias("stations"))
        .agg(
            F.count("*").alias("regions"),
            F.coalesce(F.sum("stations"), F.lit(0)).alias("stations"),
        )
    )
    combined = union_snapshots(collection_stats, station_stats)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
