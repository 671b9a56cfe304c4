"""National and regional time series by event hour, and particulate spike detection."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.functions.clock import from_hour_index, to_hour_index
from dustline.functions.parsing import event_time, grade
from dustline.functions.stats import (
    partial_mean_aggregates,
    merge_partial_means,
    reported_mean_from_parts,
)
from dustline.operators.cleaning import with_readings
from dustline.operators.reshape import unpivot_measures
from dustline.operators.runs import aggregate_consecutive_hours, peak_hour
from dustline.operators.selection import WEEK, filter_lookback
from dustline.schema import PARTICULATES, POLLUTANTS


def partial_aggregates_by_event_hour(
    measurements: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute partial aggregates for each measure's mean per key and event ``hour`` index.

    Rows without a valid event time are dropped. All stations use the same timestamp format, so rows
    are pre-aggregated by the raw string and each distinct string is parsed only once.
    """
    partials = (
        with_readings(measurements, [*keys, "datatime"], measures)
        .groupBy(*keys, "datatime")
        .agg(
            *(expr for measure in measures for expr in partial_mean_aggregates(measure))
        )
    )
    # Filter on the count, since Spark would push a predicate on the hour down to the raw rows.
    merge_aggs = [expr for measure in measures for expr in merge_partial_means(measure)]
    return (
        partials.withColumn("hour", to_hour_index(event_time()))
        .groupBy(*keys, "hour")
        .agg(*merge_aggs, F.count("hour").alias("valid"))
        .filter("valid > 0")
        .drop("valid")
    )


def _national_means(
    measurements: DataFrame, as_of: datetime | None, lookback: timedelta
) -> DataFrame:
    partials = partial_aggregates_by_event_hour(
        filter_lookback(measurements, lookback, as_of), [], PARTICULATES
    )
    return partials.select("hour", *map(reported_mean_from_parts, PARTICULATES))


def hourly_trend(
    measurements: DataFrame, as_of: datetime | None = None, lookback: timedelta = WEEK
) -> DataFrame:
    """Compute national mean PM10 and PM2.5 per event hour, oldest first.

    The lookback applies to collection time. Stale readings are not deduplicated, so they count once
    for each collection they appear in.
    """
    means = _national_means(measurements, as_of, lookback)
    return means.withColumn("hour", from_hour_index(F.col("hour"))).orderBy("hour")


def _with_baselines(
    means: DataFrame, keys: Sequence[str], measures: Sequence[str], baseline_hours: int
) -> DataFrame:
    """Add ``base_<measure>``, the minimum ``avg_<measure>`` over the preceding ``baseline_hours``.

    Each mean is exploded to the hours whose baseline it contributes to. Unlike a window function,
    this needs no partition key, which the national series lacks.
    """
    offset = F.col("age")
    aggs = []
    for measure in measures:
        mean = F.col(f"avg_{measure}")
        aggs.append(F.min(F.when(offset == 0, mean)).alias(f"avg_{measure}"))
        aggs.append(F.min(F.when(offset > 0, mean)).alias(f"base_{measure}"))
    return (
        means.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_hours))))
        .groupBy(*keys, (F.col("hour") + offset).alias("hour"))
        .agg(*aggs, F.min(offset).alias("youngest"))
        .filter("youngest = 0")
        .drop("youngest")
    )


def _is_spike(measure: str, ratio: float) -> Column:
    """Check if a mean is at least ``ratio`` times its baseline; null without a positive baseline."""
    mean = F.col(f"avg_{measure}")
    baseline = F.col(f"base_{measure}")
    # Compare as decimals to avoid floating-point error: as doubles, 3 * 10.05 exceeds 30.15.
    decimal_type = "decimal(24, 4)"
    meets_threshold = mean.try_cast(decimal_type) >= baseline.try_cast(
        decimal_type
    ) * F.lit(Decimal(str(ratio)))
    return F.when(baseline > 0, F.coalesce(meets_threshold, mean >= baseline * ratio))


def detect_spikes(
    measurements: DataFrame,
    as_of: datetime | None = None,
    ratio: float = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find hours in the last week when national PM10 reached ``ratio`` times its trailing minimum.

    ``coarse`` is true if PM2.5 did not also spike, which indicates windblown dust.
    """
    means = _with_baselines(
        _national_means(measurements, as_of, WEEK), [], PARTICULATES, baseline_hours
    )
    spikes = means.filter(_is_spike("pm10", ratio)).withColumn(
        "coarse", ~_is_spike("pm25", ratio)
    )
    return spikes.withColumn("hour", from_hour_index(F.col("hour"))).orderBy("hour")


def region_spike_onset(
    measurements: DataFrame, ratio: float = 3, baseline_hours: int = 24
) -> DataFrame:
    """Find each region's consecutive hours with PM10 at least ``ratio`` times its trailing minimum."""
    valid_rows = measurements.filter("sidoname IS NOT NULL")
    means = partial_aggregates_by_event_hour(valid_rows, ["sidoname"], ["pm10"]).select(
        "sidoname", "hour", reported_mean_from_parts("pm10")
    )
    spikes = _with_baselines(means, ["sidoname"], ["pm10"], baseline_hours).filter(
        _is_spike("pm10", ratio)
    )
    peak = F.max("avg_pm10").alias("peak_pm10")
    return aggregate_consecutive_hours(
        spikes, ["sidoname"], peak, peak_hour("avg_pm10")
    )


def diurnal_profile(measurements: DataFrame) -> DataFrame:
    """Compute each pollutant's count, mean and maximum per monitoring network and hour of day."""
    summary_aggs = [
        F.expr(
            f"struct(count({p}) AS n, avg({p}) AS avg_value, max({p}) AS max_value)"
        ).alias(p)
        for p in POLLUTANTS
    ]
    hourly_stats = (
        with_readings(
            measurements, ["mangname", F.hour(event_time()).alias("hour_of_day")]
        )
        .groupBy("mangname", "hour_of_day")
        .agg(*summary_aggs, F.count("hour_of_day").alias("valid"))
        .filter("valid > 0")
    )
    return unpivot_measures(
        hourly_stats, ["mangname", "hour_of_day"], POLLUTANTS
    ).filter("n > 0")


def pollutant_grade_shares(measurements: DataFrame) -> DataFrame:
    """Count rows by grade for each day, region and measure, with the share graded bad or worse.

    Grade combinations have low cardinality, so rows are pre-aggregated by raw value before parsing.
    """
    measures = ["khai", *POLLUTANTS]
    keys = ["collected_date", "sidoname"]
    combination_counts = measurements.groupBy(
        F.to_date("collected_at").alias("collected_date"),
        "sidoname",
        *(F.col(f"{measure}grade").alias(measure) for measure in measures),
    ).count()
    grade_codes = {
        "good": 1,
        "moderate": 2,
        "bad": 3,
        "very_bad": 4,
        "not_measured": None,
    }
    count_aggs = [
        F.sum(
            F.when(F.col("grade").eqNullSafe(code), F.col("count")).otherwise(0)
        ).alias(name)
        for name, code in grade_codes.items()
    ]
    bad_share = F.expr("try_divide(bad + very_bad, good + moderate + bad + very_bad)")
    return (
        combination_counts.unpivot([*keys, "count"], measures, "measure", "text")
        .withColumn("grade", grade("text"))
        .groupBy(*keys, "measure")
        .agg(*count_aggs)
        .withColumn("bad_share", bad_share)
    )
