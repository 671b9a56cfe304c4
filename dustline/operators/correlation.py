"""Pearson correlations between pollutants, and between regions over time."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.functions.stats import (
    CORRELATION_DECIMAL_PLACES,
    mean_from_parts,
    pearson,
)
from dustline.operators.cleaning import union_snapshots, with_readings
from dustline.operators.selection import WEEK, filter_lookback
from dustline.operators.trends import partial_aggregates_by_event_hour
from dustline.schema import POLLUTANTS
from dustline.sources.workspace import materialize

_DISTINCT_PAIRS = tuple(combinations(sorted(POLLUTANTS), 2))


def correlate_columns(
    df: DataFrame, pairs: Iterable[tuple[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded ``r`` and ``n`` per key and numeric column pair ``(x, y)`` in one scan.

    Nulls are excluded pairwise, and only partial aggregates are shuffled. Without grouping keys,
    the result has one row per pair even if the input is empty.
    """
    pairs = list(pairs)
    if not keys:
        df = union_snapshots(df, df.sparkSession.range(0, 1, 1, 1).select())
    stack_args = ", ".join(
        f"{index}, if({y} IS NULL, NULL, {x}), if({x} IS NULL, NULL, {y})"
        for index, (x, y) in enumerate(pairs)
    )
    x_names, y_names = (F.lit(list(names)) for names in zip(*pairs))
    return (
        df.selectExpr(*keys, f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy(*keys, "pair")
        .agg(pearson("a", "b").alias("r"), F.count("a").alias("n"))
        .withColumns({"x": x_names[F.col("pair")], "y": y_names[F.col("pair")]})
        .select(*keys, "x", "y", "r", "n")
    )


def _round_correlations(cells: DataFrame) -> DataFrame:
    return cells.withColumn("r", F.round("r", CORRELATION_DECIMAL_PLACES))


def correlation_cells(
    measurements: DataFrame, as_of: datetime | None = None, lookback: timedelta = WEEK
) -> DataFrame:
    """Return all 36 unrounded pollutant correlations by computing one triangle and mirroring it."""
    readings = with_readings(filter_lookback(measurements, lookback, as_of), [])
    upper_triangle = correlate_columns(
        readings, combinations_with_replacement(POLLUTANTS, 2)
    )
    symmetric_pairs_sql = (
        "inline(array_distinct(array(struct(x, y), struct(y AS x, x AS y))))"
    )
    return upper_triangle.selectExpr(symmetric_pairs_sql, "r", "n")


def pollutant_correlation(
    measurements: DataFrame, as_of: datetime | None = None, lookback: timedelta = WEEK
) -> DataFrame:
    """Return correlations as ``x``, ``y``, ``r``, ``n``; ``r`` is null if a column is constant."""
    return _round_correlations(correlation_cells(measurements, as_of, lookback))


def pivot_to_matrix(cells: DataFrame) -> DataFrame:
    """Pivot correlation cells into a square matrix with one row and column per pollutant."""
    columns = [
        F.max(F.when(F.col("y") == name, F.col("r"))).alias(name) for name in POLLUTANTS
    ]
    matrix = cells.groupBy(F.col("x").alias("pollutant")).agg(*columns)
    return matrix.orderBy(F.array_position(F.lit(list(POLLUTANTS)), F.col("pollutant")))


def rank_pairs(measurements: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Rank the 15 pollutant pairs by descending seven-day ``abs(r)``; ties share a ``place``."""
    readings = with_readings(filter_lookback(measurements, WEEK, as_of), [])
    cells = _round_correlations(correlate_columns(readings, _DISTINCT_PAIRS))
    all_pairs = cells.agg(F.collect_list(F.struct("x", "y", "r", "n")).alias("pairs"))
    stronger_count = F.size(
        F.filter("pairs", lambda other: F.abs(other["r"]) > F.abs("r"))
    )
    return (
        all_pairs.select(F.inline("pairs"), "pairs")
        .withColumn("place", F.when(F.col("r").isNotNull(), stronger_count + 1))
        .drop("pairs")
        .orderBy(F.asc_nulls_last("place"), "x", "y")
    )


def region_correlation(measurements: DataFrame) -> DataFrame:
    """Compute correlations for the 15 pollutant pairs per region and collection date."""
    collected_date = F.to_date("collected_at").alias("collected_date")
    readings = with_readings(measurements, ["sidoname", collected_date])
    return _round_correlations(
        correlate_columns(readings, _DISTINCT_PAIRS, ["sidoname", "collected_date"])
    )


def region_lag_correlation(
    measurements: DataFrame, max_lag_hours: int = 12
) -> DataFrame:
    """Compute the lagged cross-correlation of hourly PM10 between each pair of regions.

    Dust transported between regions appears as a peak at a positive lag. Data is pre-aggregated to
    one mean per region and hour, so the self-join does not grow with the number of stations.
    """
    with_region = measurements.filter("sidoname IS NOT NULL")
    hourly_means = materialize(
        partial_aggregates_by_event_hour(with_region, ["sidoname"], ["pm10"])
        .filter("pm10_count > 0")
        .select("sidoname", "hour", mean_from_parts("pm10"))
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours)))
    leaders = hourly_means.withColumn("lag_hours", lags).selectExpr(
        "sidoname AS leader",
        "hour + lag_hours AS hour",
        "lag_hours",
        "avg_pm10 AS earlier",
    )
    followers = hourly_means.selectExpr(
        "sidoname AS follower", "hour", "avg_pm10 AS later"
    )
    return _round_correlations(
        leaders.join(followers, "hour")
        .filter("leader != follower")
        .groupBy("leader", "follower", "lag_hours")
        .agg(pearson("earlier", "later").alias("r"), F.count("*").alias("n"))
        .filter("n >= 2")
    )
