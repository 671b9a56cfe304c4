"""Row-level parsing, timestamping, unions and validation. None of these require a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.functions.clock import feed_now, wall_clock_literal
from dustline.functions.parsing import (
    clean_text,
    event_time,
    grade,
    number,
    reading,
    whole_number,
)
from dustline.schema import (
    FEED_COLUMNS,
    GRADE_COLUMNS,
    POLLUTANTS,
    STATION_COLUMNS,
    VALUE_COLUMNS,
)


def _parse_column(name: str) -> Column:
    if name == "datatime":
        return event_time(name)
    if name in VALUE_COLUMNS:
        return number(name)
    if name in GRADE_COLUMNS:
        return whole_number(name)
    return clean_text(name)


def parse_measurements(measurements: DataFrame) -> DataFrame:
    """Parse values as doubles, grades as integers and ``datatime`` as a timestamp.

    Missing and malformed fields become null; no row is dropped.
    """
    feed_columns = [
        name for name in measurements.columns if name.lower() in FEED_COLUMNS
    ]
    return measurements.withColumns(
        {name: _parse_column(name.lower()) for name in feed_columns}
    )


def with_readings(
    measurements: DataFrame,
    columns: Iterable[str | Column],
    measures: Iterable[str] = POLLUTANTS,
) -> DataFrame:
    """Select ``columns``, followed by one parsed numeric column per measure."""
    return measurements.select(*columns, *map(reading, measures))


def complete_readings(
    measurements: DataFrame,
    columns: Sequence[str],
    measures: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Apply ``with_readings`` and drop rows where any measure is null."""
    return drop_null_rows(with_readings(measurements, columns, measures), measures)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given computed ``columns``.

    Predicate pushdown would move a filter below the projection and parse every string twice.
    Exploding a single-element or null array drops the same rows without being pushed down.
    """
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    explode_filter = F.expr(f"explode(if({not_null_sql}, array(0), NULL))")
    return df.withColumn("_kept", explode_filter).drop("_kept")


def with_collection_time(
    snapshot: DataFrame, collected_at: datetime | None = None
) -> DataFrame:
    """Add a constant ``collected_at``, defaulting to the current time in the feed's time zone."""
    return snapshot.withColumn(
        "collected_at", wall_clock_literal(collected_at or feed_now())
    )


def union_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Union snapshots by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), snapshots
    )


def with_failure_reasons(measurements: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks that is empty for valid rows.

    Missing readings do not fail validation, since sensors are routinely offline.
    """

    def is_present(name: str) -> Column:
        return clean_text(name).isNotNull()

    def is_invalid(name: str, parse: Callable[[str], Column]) -> Column:
        # Referencing the value twice makes Spark codegen extract the parser into its own method.
        # Inlining all parsers would exceed the JVM's 8,000-byte method limit for JIT compilation.
        value = parse(name)
        return (value.isNull() | (value < 0)) & is_present(name)

    def any_of(conditions: Iterable[Column]) -> Column:
        return reduce(lambda a, b: a | b, conditions)

    event_ts = F.col("_event_time")
    checks = {
        "no_station": any_of(~is_present(name) for name in STATION_COLUMNS),
        "bad_time": event_ts.isNull() & is_present("datatime"),
        "future_time": event_ts > F.col("collected_at") + F.expr("INTERVAL 1 HOUR"),
        "bad_value": any_of(is_invalid(f"{p}value", number) for p in POLLUTANTS),
        "bad_grade": is_invalid("khaigrade", grade),
    }
    reasons = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    with_event_time = measurements.withColumn("_event_time", event_time())
    return with_event_time.withColumn("reasons", reasons).drop("_event_time")
