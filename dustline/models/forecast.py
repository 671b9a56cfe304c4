"""One-hour-ahead PM2.5 forecasting, backtested on the last day of data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from dustline.functions.clock import from_hour_index, to_hour_index
from dustline.functions.stats import exact_mean
from dustline.operators.readings import hourly_values
from dustline.operators.selection import latest_collection_time
from dustline.operators.series import station_hour_window
from dustline.schema import STATION_COLUMNS
from dustline.sources.workspace import Workspace, materialize

# Prior feature weights. They blend the latest value with the mean of the preceding hours, adjusted
# for the regional change since then, and revert isolated spikes towards the baseline.
PRIOR_WEIGHTS = {
    "intercept": 0.0,
    "previous": 0.6,
    "station_before": 0.4,
    "station_day": 0.0,
    "region_now": 0.4,
    "region_before": -0.4,
    "region_day": 0.0,
    "lone_spike": -0.5,
}
# Regularisation strength, equivalent to 100 examples in which a feature varies by 5 μg/m³.
_PRIOR_STRENGTH = 100 * 5.0**2
_IRLS_ITERATIONS = 3


@dataclass(frozen=True)
class BacktestResult:
    """Test-period ``actual``, ``previous`` and ``forecast`` values, and the fitted weights."""

    forecasts: DataFrame
    weights: dict[str, float]

    def errors(self) -> Row:
        """Return the RMSE of the forecast and of the persistence (last-value) baseline."""
        return self.forecasts.selectExpr(
            "count(*) AS hours",
            "sqrt(avg(pow(forecast - actual, 2))) AS forecast_rmse",
            "sqrt(avg(pow(previous - actual, 2))) AS repeat_rmse",
        ).first()


def _build_examples(hourly: DataFrame, regional: DataFrame) -> DataFrame:
    """Build one example per pair of consecutive hours: features at t and the target at t + 1."""
    preceding_3h = station_hour_window().rangeBetween(-3, -1)
    trailing_24h = station_hour_window().rangeBetween(-23, Window.currentRow)
    return (
        hourly.join(regional, ["sidoname", "hour"])
        .select(
            *STATION_COLUMNS,
            (F.col("hour") + 1).alias("hour"),
            F.lead("hour").over(station_hour_window()).alias("next_hour"),
            F.lead("pm25").over(station_hour_window()).alias("actual"),
            F.col("pm25").alias("previous"),
            F.coalesce(F.avg("pm25").over(preceding_3h), "pm25").alias(
                "station_before"
            ),
            F.avg("pm25").over(trailing_24h).alias("station_day"),
            "region_now",
            F.coalesce(F.avg("region_now").over(preceding_3h), "region_now").alias(
                "region_before"
            ),
            F.avg("region_now").over(trailing_24h).alias("region_day"),
        )
        .filter("next_hour = hour")
        .withColumn(
            "lone_spike", F.expr("greatest(0, previous - 2 * station_before - 5)")
        )
        .withColumn("intercept", F.lit(1.0))
    )


def _linear_predictor(weights: dict[str, float]) -> Column:
    return sum(F.col(name) * weight for name, weight in weights.items())


def _learn(examples: DataFrame, outlier_scale: float) -> dict[str, float]:
    """Fit a ridge regression with Cauchy loss using IRLS, regularised towards the prior weights."""
    names, weights = [*PRIOR_WEIGHTS, "actual"], PRIOR_WEIGHTS
    upper = np.triu_indices(len(names))
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    sums = [
        F.expr(f"coalesce(sum({names[i]} * {names[j]}), 0)") for i, j in zip(*upper)
    ]
    # Down-weight high-leverage rows, which would dominate the sums even with small residuals.
    leverage = F.hypot(
        F.lit(1.0), F.greatest(*map(F.abs, PRIOR_WEIGHTS)) / (10 * outlier_scale)
    )
    for _ in range(_IRLS_ITERATIONS):
        residual = (F.col("actual") - _linear_predictor(weights)) / outlier_scale
        damped = examples.withColumn(
            "damping", F.hypot(F.lit(1.0), residual) * leverage
        )
        scaled = damped.selectExpr(
            *(f"nanvl({name} / damping, 0) AS {name}" for name in names)
        )
        products = np.zeros((len(names), len(names)))
        products[upper] = products.T[upper] = scaled.agg(*sums).first()
        gram = products[:-1, :-1] + _PRIOR_STRENGTH * np.eye(len(prior))
        fitted = np.linalg.solve(gram, products[:-1, -1] + _PRIOR_STRENGTH * prior)
        weights = dict(zip(PRIOR_WEIGHTS, fitted.tolist()))
    # Round for reproducibility: the last digits depend on floating-point summation order.
    return {name: round(weight, 6) for name, weight in weights.items()}


def _forecast(weights: dict[str, float]) -> Column:
    prediction = _linear_predictor(weights)
    finite_prediction = F.when(F.abs(prediction) < float("inf"), prediction)
    return F.coalesce(finite_prediction, "previous").alias("forecast")


def backtest_pm25(
    measurements: DataFrame, test_hours: int = 24, outlier_scale: float = 50
) -> BacktestResult:
    """Train on all but the last ``test_hours`` and forecast each held-out hour one step ahead.

    The model is linear in recent station and regional values. The regional features help separate
    station-level noise from real changes, and ``lone_spike`` models reversion after a sudden jump.
    The weights move away from ``PRIOR_WEIGHTS`` as training data accumulates. Outliers are
    down-weighted rather than dropped: a residual of ``outlier_scale`` halves an example's weight.
    """
    hour = F.col("hour")
    test_end = to_hour_index(latest_collection_time(measurements))
    test_start = test_end - (test_hours - 1)
    with Workspace(measurements.sparkSession, "forecast") as workspace:
        hourly = workspace.store(hourly_values(measurements, "pm25"))
        regional = workspace.store(
            hourly.groupBy("sidoname", "hour").agg(
                exact_mean("pm25").alias("region_now")
            )
        )
        training = workspace.store(
            _build_examples(hourly.filter(hour < test_start), regional).drop(
                *STATION_COLUMNS
            )
        )
        weights = _learn(training, outlier_scale)
        recent = _build_examples(
            hourly.filter(hour.between(test_start - 24, test_end)), regional
        )
        forecasts = recent.filter(hour >= test_start).select(
            *STATION_COLUMNS,
            from_hour_index(hour).alias("hour"),
            "actual",
            "previous",
            _forecast(weights),
        )
        return BacktestResult(materialize(forecasts), weights)
