"""Deduplicate collected rows to one reading per station and event time.

The feed repeats stale readings for days, sometimes with revisions, and loads can run twice.
Deduplication uses aggregates instead of window functions so that duplicates are combined map-side:
even a reading loaded a billion times shuffles only one row per task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.functions.clock import to_hour_index
from dustline.functions.parsing import event_time, number
from dustline.operators.cleaning import with_readings, drop_null_rows
from dustline.operators.reshape import unpivot_measures
from dustline.operators.selection import STATION_KEY, with_station_key
from dustline.schema import POLLUTANTS, STATION_COLUMNS
from dustline.sources.layout import repartition_by_day

READING_COLUMNS = (*STATION_COLUMNS, "event_time")
_READING_KEY = (*STATION_KEY, "event_time")


def _reading_versions(measurements: DataFrame) -> DataFrame:
    key_columns = [*STATION_KEY, event_time().alias("event_time"), "collected_at"]
    return drop_null_rows(
        with_readings(with_station_key(measurements), key_columns), ["event_time"]
    )


def deduplicate_readings(measurements: DataFrame, by_day: bool = False) -> DataFrame:
    """Return the latest collected version of each reading, with its row count in ``copies``.

    Ties within a collection are broken by the highest pollutant values, regardless of row order.

    With ``by_day``, each task holds a bounded chunk of one event date, ready to be written. This
    avoids a sort and a second shuffle, but duplicates are only removed after the shuffle.
    """
    latest_version = F.max(F.struct("collected_at", *POLLUTANTS)).alias("latest")
    row_count = F.count("*").alias("copies")
    versions = _reading_versions(measurements)
    keys = _READING_KEY
    if by_day:
        with_date = versions.withColumn("day", F.to_date("event_time")).drop(
            "station_hash"
        )
        # Hashes do not compress, so recomputing the column is cheaper than shuffling it.
        versions = with_station_key(
            repartition_by_day(with_date, "day", READING_COLUMNS)
        )
        keys = (*keys, "piece")
    deduplicated = versions.groupBy(*keys).agg(latest_version, row_count)
    fields = [f"latest.{name}" for name in (*POLLUTANTS, "collected_at")]
    return deduplicated.select(*READING_COLUMNS, *fields, "copies")


def reading_revisions(measurements: DataFrame) -> DataFrame:
    """Return the pollutant values that differ between a reading's first and last collection."""

    def summarize_revisions(pollutant: str) -> Column:
        collected_at_sql = f"if({pollutant} IS NULL, NULL, collected_at)"
        return F.expr(f"""struct(
                min_by({pollutant}, {collected_at_sql}) AS old_value, max_by({pollutant}, {collected_at_sql}) AS new_value,
                min({collected_at_sql}) AS first_collected, max({collected_at_sql}) AS last_collected,
                count({pollutant}) AS collections)""").alias(pollutant)

    revision_summaries = (
        _reading_versions(measurements)
        .groupBy(*_READING_KEY, "collected_at")
        .agg(*(F.max(name).alias(name) for name in POLLUTANTS))
        .withColumn("versions", F.count("*").over(Window.partitionBy(*_READING_KEY)))
        .filter("versions > 1")
        .groupBy(*_READING_KEY)
        .agg(*map(summarize_revisions, POLLUTANTS))
    )
    return unpivot_measures(revision_summaries, READING_COLUMNS, POLLUTANTS).filter(
        "old_value != new_value"
    )


def latest_per_hour(
    measurements: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the latest non-null version of each value per station and event ``hour`` index.

    Ties are broken by the highest value, and hours with only nulls are dropped. The result has at
    most 8,784 rows per station per year, so windows partitioned by station are safe regardless of
    skew in the raw data.
    """
    parsed = with_station_key(measurements).select(
        *STATION_KEY,
        "collected_at",
        to_hour_index(event_time()).alias("hour"),
        *(expr.alias(name) for name, expr in value_exprs.items()),
    )
    # Skip nulls inside the aggregate, since a filter would parse every string a second time.
    latest_aggs = [
        F.expr(
            f"max(if(hour IS NULL OR {name} IS NULL, NULL, struct(collected_at, {name}))).{name}"
        ).alias(name)
        for name in value_exprs
    ]
    return (
        parsed.groupBy(*STATION_KEY, "hour")
        .agg(*latest_aggs)
        .dropna(how="all", subset=list(value_exprs))
    )


def hourly_values(measurements: DataFrame, *measures: str) -> DataFrame:
    """Return each station's hourly time series for ``measures`` (see ``latest_per_hour``)."""
    return latest_per_hour(
        measurements, {name: number(f"{name}value") for name in measures}
    )
