"""Data quality checks on loaded tables: profiling, completeness, freshness and reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.functions.clock import from_hour_index, to_hour_index, hours_between
from dustline.functions.parsing import event_time, number
from dustline.operators.cleaning import union_snapshots, with_readings
from dustline.operators.reshape import generate_integer_range
from dustline.schema import FEED_COLUMNS, POLLUTANTS, STATION_COLUMNS
from dustline.sources.layout import required_task_count
from dustline.sources.workspace import materialize


def column_profile(measurements: DataFrame) -> DataFrame:
    """Profile each feed column: rows per value category, distinct count, max length and range.

    Values are counted before they are classified, so each distinct string is parsed only once.
    """
    stack_args = ", ".join(
        f"{index}, {name}" for index, name in enumerate(FEED_COLUMNS)
    )
    value_counts = (
        measurements.selectExpr(
            f"stack({len(FEED_COLUMNS)}, {stack_args}) AS (id, text)"
        )
        .groupBy("id", "text")
        .count()
    )
    column_ids = measurements.sparkSession.range(0, len(FEED_COLUMNS), 1, 1)
    category = (
        F.when(F.col("text").isNull(), "null")
        .when(F.trim("text") == "", "blank")
        .when(F.trim("text") == "-", "dash")
        .when(F.col("number").isNotNull(), "number")
        .otherwise("other")
    )
    count_aggs = [
        F.expr(f"sum(if(kind = '{name}', count, 0))").alias(f"{name}_rows")
        for name in ("null", "blank", "dash", "number", "other")
    ]
    return (
        union_snapshots(value_counts, column_ids.withColumn("count", F.lit(0)))
        .withColumn("number", number("text"))
        .withColumn("kind", category)
        .groupBy(F.lit(list(FEED_COLUMNS))[F.col("id")].alias("column_name"))
        .agg(
            *count_aggs,
            F.count("text").alias("distinct_texts"),
            F.max(F.length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def _serialize_feed_fields() -> Column:
    """Serialize the feed fields to a string that is equal for two rows only if all fields match."""
    escape_template = (
        "coalesce(replace(replace(string({}), '~', '~t'), '|', '~b'), '~')"
    )
    return F.concat_ws(
        "|", *(F.expr(escape_template.format(name)) for name in FEED_COLUMNS)
    )


def collection_calendar(measurements: DataFrame) -> DataFrame:
    """Classify each hour in the table's time range as missed, collected once or rerun.

    ``repeated_rows`` counts exact duplicates, which indicate that a load ran twice.
    """
    serialized = measurements.select(
        "collected_at", _serialize_feed_fields().alias("fields")
    )
    parallelism = measurements.sparkSession.sparkContext.defaultParallelism
    # Nearly all rows are unique, so map-side aggregation would only cause spills.
    hourly_stats = materialize(
        serialized.repartition(
            max(parallelism, required_task_count(serialized.count())),
            *serialized.columns,
        )
        .groupBy(*serialized.columns)
        .count()
        .groupBy("collected_at")
        .agg(F.sum("count").alias("loaded"), F.count("*").alias("different"))
        .groupBy(to_hour_index(F.col("collected_at")).alias("hour"))
        .agg(
            F.count("*").alias("collections"),
            F.sum("loaded").alias("row_count"),
            F.sum(F.col("loaded") - F.col("different")).alias("repeated_rows"),
        )
    )
    calendar = (
        generate_integer_range(hourly_stats, "hour")
        .join(hourly_stats, "hour", "left")
        .fillna(0)
    )
    count = F.col("collections")
    status = F.when(count == 0, "missed").when(count == 1, "single").otherwise("rerun")
    return calendar.withColumns(
        {"hour": from_hour_index(F.col("hour")), "status": status}
    ).orderBy("hour")


def reading_lag(measurements: DataFrame) -> DataFrame:
    """Compute each region's distribution of event-to-collection lag, in whole hours."""
    lag = hours_between(F.col("event_time"), F.col("collected_at"))
    counts = (
        measurements.groupBy("sidoname", "collected_at", "datatime")
        .count()
        .withColumn("event_time", event_time())
        .groupBy("sidoname", lag.alias("lag_hours"))
        .agg(F.sum("count").alias("n"))
    )
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("sidoname"))
    )


def table_reconciliation(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Count matched and unmatched rows between the hourly and daily tables, per collection.

    Rows match on station, raw timestamp string and parsed pollutant values, so number formatting is
    ignored. Only collections present in both tables are parsed and compared row by row.
    """
    combined = union_snapshots(
        hourly.withColumn("is_hourly", F.lit(True)),
        daily.withColumn("is_hourly", F.lit(False)),
    )
    count_aggs = [
        F.count_if(F.col("is_hourly")).alias("hourly_rows"),
        F.count_if(~F.col("is_hourly")).alias("daily_rows"),
    ]
    totals = materialize(combined.groupBy("collected_at").agg(*count_aggs))
    overlapping_rows = combined.join(
        totals.filter("hourly_rows > 0 AND daily_rows > 0"), "collected_at", "semi"
    )
    match_keys = ["collected_at", *STATION_COLUMNS, "datatime"]
    match_counts = (
        with_readings(overlapping_rows, [*match_keys, "is_hourly"])
        .groupBy(*match_keys, *POLLUTANTS)
        .agg(*count_aggs)
        .groupBy("collected_at")
        .agg(F.sum(F.least("hourly_rows", "daily_rows")).alias("matched"))
    )
    unmatched_exprs = {
        "only_hourly": F.expr("hourly_rows - matched"),
        "only_daily": F.expr("daily_rows - matched"),
    }
    return (
        totals.join(match_counts, "collected_at", "left")
        .fillna(0)
        .withColumns(unmatched_exprs)
    )
