"""Data for the three standard charts, independent of any plotting library."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.operators.correlation import correlation_cells, pollutant_correlation
from dustline.operators.ranking import region_ranking
from dustline.operators.trends import hourly_trend
from dustline.schema import POLLUTANTS

STRONG_CORRELATION = 0.5


def chart_series(df: DataFrame, x: Column, series: Mapping[str, str]) -> DataFrame:
    """Unpivot to ``x``, ``series``, ``value`` rows; ``series`` maps series names to columns."""
    wide = df.select(
        x.alias("x"), *(F.col(column).alias(name) for name, column in series.items())
    )
    return wide.unpivot("x", list(series), "series", "value")


def standard_charts(
    measurements: DataFrame, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Return the data for the regional bar chart, hourly trend lines and correlation heatmap."""
    time_label = F.substring_index(F.col("hour").cast("string"), ":", 2)
    ranking = region_ranking(measurements, as_of)
    trend = hourly_trend(measurements, as_of)
    matrix = pollutant_correlation(measurements, as_of)
    return {
        "bar": chart_series(ranking, F.col("sidoname"), {"pm25": "avg_pm25"}),
        "line": chart_series(
            trend, time_label, {"pm10": "avg_pm10", "pm25": "avg_pm25"}
        ),
        "heatmap": matrix.selectExpr("x", "y AS series", "r AS value"),
    }


def heatmap_cells(
    measurements: DataFrame,
    as_of: datetime | None = None,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Return seven-day correlation cells with indices, a label and a strong-correlation flag."""
    axis = F.lit(list(POLLUTANTS))
    r = F.col("r")
    return correlation_cells(measurements, as_of).select(
        "x",
        "y",
        (F.array_position(axis, F.col("x")) - 1).cast("int").alias("row_index"),
        (F.array_position(axis, F.col("y")) - 1).cast("int").alias("col_index"),
        r,
        F.when(r.isNotNull(), F.format_string("%.2f", r)).alias("label"),
        (F.abs(r) > threshold).eqNullSafe(True).alias("strong"),
    )
