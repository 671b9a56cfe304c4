"""Hourly time series analyses per station (see ``readings.latest_per_hour``)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dustline.functions.clock import from_hour_index
from dustline.functions.labels import MODERATE_HIGH
from dustline.functions.parsing import grade
from dustline.operators.medians import exact_medians
from dustline.operators.readings import hourly_values, latest_per_hour
from dustline.operators.reshape import unpivot_measures
from dustline.operators.runs import aggregate_consecutive_hours, peak_hour
from dustline.operators.selection import STATION_KEY
from dustline.schema import PARTICULATES, STATION_COLUMNS
from dustline.sources.workspace import Workspace, materialize


def station_hour_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by hour."""
    return Window.partitionBy(*STATION_KEY).orderBy("hour")


def rolling_24h_means(measurements: DataFrame) -> DataFrame:
    """Return hourly PM10 and PM2.5 with their trailing 24-hour means, including the current hour."""
    rolling_window = station_hour_window().rangeBetween(-23, Window.currentRow)
    rolling_exprs = {
        name: F.struct(
            F.col(name).alias("value"),
            F.avg(name).over(rolling_window).alias("mean_24h"),
            F.count(name).over(rolling_window).cast("int").alias("hours"),
        )
        for name in PARTICULATES
    }
    rolling_stats = hourly_values(measurements, *PARTICULATES).withColumns(
        rolling_exprs
    )
    with_timestamp = rolling_stats.withColumn("hour", from_hour_index(F.col("hour")))
    return (
        unpivot_measures(with_timestamp, [*STATION_COLUMNS, "hour"], PARTICULATES)
        .filter("value IS NOT NULL")
        .select(*STATION_COLUMNS, "pollutant", "hour", "value", "mean_24h", "hours")
    )


def gap_fill(measurements: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Fill gaps of up to ``max_gap_hours`` in hourly PM2.5 using linear interpolation."""
    with_deltas = hourly_values(measurements, "pm25").withColumns(
        {
            "span": F.lead("hour").over(station_hour_window()) - F.col("hour"),
            "rise": F.lead("pm25").over(station_hour_window()) - F.col("pm25"),
        }
    )
    gap_hours = F.col("span") - 1
    offsets = F.sequence(
        F.lit(0), F.when(gap_hours <= max_gap_hours, gap_hours).otherwise(0)
    )
    return with_deltas.withColumn("step", F.explode(offsets)).select(
        *STATION_COLUMNS,
        from_hour_index(F.expr("hour + step")).alias("hour"),
        F.expr("if(step = 0, pm25, pm25 + rise * step / span)").alias("pm25"),
        F.expr("step > 0").alias("filled"),
    )


def exceedance_episodes(
    measurements: DataFrame, limit: float = MODERATE_HIGH
) -> DataFrame:
    """Find each station's consecutive hours of PM2.5 above ``limit``, with duration and peak."""
    return aggregate_consecutive_hours(
        hourly_values(measurements, "pm25").filter(F.col("pm25") > limit),
        STATION_KEY,
        F.max("pm25").alias("peak_pm25"),
        peak_hour("pm25"),
        F.avg("pm25").alias("avg_pm25"),
    ).drop("station_hash")


def stuck_sensors(measurements: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with a constant PM10 or PM2.5 value.

    Both sensors are processed in one pass over the sorted series: each run's start hour is
    forward-filled, and only the last row of the run is emitted.
    """
    hour = F.col("hour")
    window = station_hour_window()

    def matches_adjacent_hour(name: str, offset: int) -> Column:
        is_adjacent = F.lead("hour", offset).over(window) == hour + offset
        return (
            is_adjacent & (F.lead(name, offset).over(window) == F.col(name))
        ).eqNullSafe(True)

    boundary_exprs = {}
    run_exprs = {}
    for name in PARTICULATES:
        boundary_exprs[f"{name}_start"] = F.when(~matches_adjacent_hour(name, -1), hour)
        boundary_exprs[f"{name}_end"] = F.when(~matches_adjacent_hour(name, 1), hour)
        run_exprs[name] = F.struct(
            F.max(f"{name}_start").over(window).alias("start"),
            F.col(f"{name}_end").alias("end"),
            F.col(name).alias("value"),
        )
    with_runs = (
        hourly_values(measurements, *PARTICULATES)
        .withColumns(boundary_exprs)
        .withColumns(run_exprs)
    )
    run_length = F.col("end") - F.col("start") + 1
    return (
        unpivot_measures(with_runs, STATION_COLUMNS, PARTICULATES)
        .filter(F.col("value").isNotNull() & (run_length >= min_hours))
        .select(
            *STATION_COLUMNS,
            "pollutant",
            from_hour_index(F.col("start")).alias("first_hour"),
            from_hour_index(F.col("end")).alias("last_hour"),
            run_length.alias("hours"),
            "value",
        )
    )


def grade_transitions(measurements: DataFrame) -> DataFrame:
    """Count hour-to-hour transitions in stations' composite grades, per region.

    ``share`` is the fraction of the region's transitions with the same ``from_grade``.
    """
    transitions = latest_per_hour(
        measurements, {"from_grade": grade("khaigrade")}
    ).withColumns(
        {
            "next_hour": F.lead("hour").over(station_hour_window()),
            "to_grade": F.lead("from_grade").over(station_hour_window()),
        }
    )
    counts = (
        transitions.filter("next_hour = hour + 1")
        .groupBy("sidoname", "from_grade", "to_grade")
        .agg(F.count("*").alias("n"))
    )
    from_grade_total = F.sum("n").over(Window.partitionBy("sidoname", "from_grade"))
    return counts.withColumn("share", F.col("n") / from_grade_total)


def daily_rollup(measurements: DataFrame, limit: float = MODERATE_HIGH) -> DataFrame:
    """Aggregate hourly PM2.5 by event date at station, region and national level."""
    station_days = (
        hourly_values(measurements, "pm25")
        .groupBy(
            F.to_date(from_hour_index(F.col("hour"))).alias("event_date"),
            *STATION_COLUMNS,
        )
        .agg(
            F.count("*").alias("hours"),
            F.sum("pm25").alias("total"),
            F.max("pm25").alias("peak"),
            F.count_if(F.col("pm25") > limit).alias("above"),
        )
    )
    grouping_sets = [
        ["event_date", *STATION_COLUMNS],
        ["event_date", "sidoname"],
        ["event_date"],
    ]
    rollup = station_days.groupingSets(
        grouping_sets, "event_date", *STATION_COLUMNS
    ).agg(
        F.count("*").alias("stations"),
        F.sum("hours").alias("station_hours"),
        (F.sum("total") / F.sum("hours")).alias("avg_pm25"),
        F.max("peak").alias("max_pm25"),
        F.sum("above").alias("hours_above"),
    )
    scope = (
        F.when(F.col("sidoname").isNull(), "nation")
        .when(F.col("stationname").isNull(), "region")
        .otherwise("station")
    )
    return rollup.select("event_date", scope.alias("scope"), *rollup.columns[1:])


def _hourly_median_and_mad(hourly: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute the PM2.5 ``median`` and median absolute deviation (``spread``) per region and hour."""
    keys = ["sidoname", "hour"]
    histogram = workspace.store(hourly.groupBy(*keys, "pm25").count())
    medians = workspace.store(exact_medians(histogram, keys, "pm25", "median"))
    deviations = histogram.join(medians, keys).withColumn(
        "deviation", F.expr("abs(pm25 - median)")
    )
    return workspace.store(
        exact_medians(deviations, keys, "deviation", "spread").join(medians, keys)
    )


def station_outliers(measurements: DataFrame, spreads: float = 5) -> DataFrame:
    """Compute each station's PM2.5 outlier count and mean deviation from the regional hourly median.

    An outlier deviates by more than ``spreads`` times the median absolute deviation (MAD). Both
    medians are exact and are computed without collecting a region's values in a single task.
    """
    deviation = F.expr("abs(pm25 - median)")
    is_outlier = (F.col("spread") > 0) & (deviation > F.col("spread") * spreads)
    with Workspace(measurements.sparkSession, "outliers") as workspace:
        hourly = workspace.store(hourly_values(measurements, "pm25"))
        return materialize(
            hourly.join(_hourly_median_and_mad(hourly, workspace), ["sidoname", "hour"])
            .groupBy(*STATION_COLUMNS)
            .agg(
                F.count("*").alias("hours"),
                F.count_if(is_outlier).alias("outlier_hours"),
                F.avg(deviation).alias("mean_deviation"),
            )
        )
