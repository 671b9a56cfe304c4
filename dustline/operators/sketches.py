"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from dustline.operators.cleaning import union_snapshots, with_readings
from dustline.operators.reshape import unpivot_measures
from dustline.operators.selection import with_station_key
from dustline.schema import POLLUTANTS, STATION_COLUMNS, build_schema

STATION_SKETCHES_SCHEMA = build_schema(
    collected_date=DateType(), sidoname=StringType(), n=LongType(), sketch=BinaryType()
)


def approx_percentiles(measurements: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each pollutant per region.

    Each estimate is an observed value with a rank error of at most ``n / accuracy``.
    """
    percentile_aggs = [
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, [0.5, 0.95, 0.99], accuracy).alias("estimates"),
        ).alias(name)
        for name in POLLUTANTS
    ]
    region_stats = (
        with_readings(measurements, ["sidoname"])
        .groupBy("sidoname")
        .agg(*percentile_aggs)
    )
    percentile_exprs = [
        "estimates[0] AS p50",
        "estimates[1] AS p95",
        "estimates[2] AS p99",
    ]
    pollutant_stats = unpivot_measures(region_stats, ["sidoname"], POLLUTANTS).filter(
        "n > 0"
    )
    return pollutant_stats.selectExpr("sidoname", "pollutant", "n", *percentile_exprs)


def station_sketches(measurements: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of stations per day and region.

    At the default precision, a sketch uses at most 16 kB and has a relative error of about 0.8%.
    """
    return (
        with_station_key(measurements)
        .groupBy(F.to_date("collected_at").alias("collected_date"), "sidoname")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64(*STATION_COLUMNS), precision).alias("sketch"),
        )
    )


def station_counts(sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations per day and region, per day, per region and overall."""
    count_aggs = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations"),
    ]
    grouping_sets = [["collected_date", "sidoname"], ["collected_date"], ["sidoname"]]
    subtotals = sketches.groupingSets(grouping_sets, "collected_date", "sidoname").agg(
        *count_aggs
    )
    return union_snapshots(subtotals, sketches.agg(*count_aggs))
