"""Compare regions by mean PM2.5 over a lookback window (24 hours by default)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustline.functions.clock import epoch_micros
from dustline.functions.labels import MODERATE_HIGH, MODERATE_LOW, band_label
from dustline.functions.stats import (
    mean_from_parts,
    partial_mean_aggregates,
    merge_partial_means,
    partial_mean_column_names,
    reported_mean,
    reported_mean_from_parts,
)
from dustline.operators.cleaning import union_snapshots, with_readings
from dustline.operators.selection import DAY, filter_lookback
from dustline.sources.workspace import materialize


def _mean_pm25_by_region(
    measurements: DataFrame, as_of: datetime | None, lookback: timedelta
) -> DataFrame:
    non_null_rows = filter_lookback(measurements, lookback, as_of).filter(
        "pm25value IS NOT NULL"
    )
    by_region = with_readings(non_null_rows, ["sidoname"], ["pm25"]).groupBy("sidoname")
    return by_region.agg(reported_mean("pm25"), F.count("*").alias("n"))


def region_ranking(
    measurements: DataFrame, as_of: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Rank regions by mean PM2.5 in descending order.

    ``n`` counts rows with a non-null raw PM2.5 value, including ``-``, which the mean excludes.
    """
    means = _mean_pm25_by_region(measurements, as_of, lookback)
    return means.orderBy(F.desc_nulls_last("avg_pm25"), F.asc_nulls_last("sidoname"))


def classify_band(
    measurements: DataFrame,
    as_of: datetime | None = None,
    low: float = MODERATE_LOW,
    high: float = MODERATE_HIGH,
) -> DataFrame:
    """Classify each region's rounded 24-hour mean as below, within or above the given band."""
    band = band_label(F.col("avg_pm25"), low, high).alias("band")
    return _mean_pm25_by_region(measurements, as_of, DAY).select(
        "sidoname", "avg_pm25", band
    )


def region_extremes(
    measurements: DataFrame, as_of: datetime | None = None, count: int = 2
) -> DataFrame:
    """Return the top and bottom ``count`` regions by 24-hour mean, breaking ties by name."""
    means = _mean_pm25_by_region(measurements, as_of, DAY).dropna(
        subset=["sidoname", "avg_pm25"]
    )
    exploded = means.withColumn(
        "side", F.explode(F.array(F.lit("highest"), F.lit("lowest")))
    )
    sort_key = F.when(F.col("side") == "highest", 1).otherwise(-1) * F.col("avg_pm25")
    rank = F.row_number().over(
        Window.partitionBy("side").orderBy(sort_key.desc(), "sidoname")
    )
    ranked = exploded.select("side", rank.alias("place"), "sidoname", "avg_pm25")
    return ranked.filter(F.col("place") <= count).orderBy("side", "place")


def zone_comparison(
    measurements: DataFrame, zones: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compare each zone's row-weighted 24-hour mean with the national mean.

    ``zones`` maps ``sidoname`` to ``zone_name``; unmatched regions are grouped under a null zone.
    The lookup is joined after the measurements are aggregated to one row per region.
    """
    region_partials = (
        with_readings(filter_lookback(measurements, DAY, as_of), ["sidoname"], ["pm25"])
        .groupBy("sidoname")
        .agg(*partial_mean_aggregates("pm25"))
        .filter("pm25_count > 0")
    )
    national_mean = (
        region_partials.agg(*merge_partial_means("pm25"))
        .select(mean_from_parts("pm25"))
        .scalar()
    )
    return (
        region_partials.join(zones, "sidoname", "left")
        .groupBy("zone_name")
        .agg(F.count("sidoname").alias("regions"), *merge_partial_means("pm25"))
        .select(
            "zone_name",
            "regions",
            F.col("pm25_count").alias("n"),
            mean_from_parts("pm25"),
            national_mean.alias("national_pm25"),
        )
        .withColumn("ratio", F.try_divide("avg_pm25", "national_pm25"))
    )


def region_ranking_history(
    measurements: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Compute the point-in-time region ranking as of each collection.

    A single scan pre-aggregates by region and collection, then a sliding window merges the sums.
    A region missing from a collection is still ranked if it has rows within the lookback window.
    """
    partials = materialize(
        with_readings(measurements, ["sidoname", "collected_at", "pm25value"], ["pm25"])
        .groupBy("sidoname", "collected_at")
        .agg(*partial_mean_aggregates("pm25"), F.count("pm25value").alias("n"))
    )
    collected_at = F.col("collected_at")
    covered_date = F.explode(
        F.sequence(F.to_date(collected_at), F.to_date(collected_at + F.lit(lookback)))
    )
    region_days = partials.select("sidoname", covered_date.alias("day")).distinct()
    collections = partials.select(
        collected_at, F.to_date(collected_at).alias("day")
    ).distinct()
    spine = region_days.join(collections, "day").withColumn("wanted", F.lit(True))

    lookback_window = (
        Window.partitionBy("sidoname")
        .orderBy(epoch_micros(collected_at))
        .rangeBetween(-(lookback // timedelta(microseconds=1)), Window.currentRow)
    )
    means = (
        union_snapshots(partials, spine)
        .withColumns(
            {
                name: F.sum(name).over(lookback_window)
                for name in (*partial_mean_column_names("pm25"), "n")
            }
        )
        .filter("wanted AND n > 0")
        .select(
            collected_at.alias("as_of"),
            "sidoname",
            reported_mean_from_parts("pm25"),
            "n",
        )
    )
    rank = F.rank().over(
        Window.partitionBy("as_of").orderBy(F.desc_nulls_last("avg_pm25"))
    )
    return means.withColumn("place", F.when(F.col("avg_pm25").isNotNull(), rank))
