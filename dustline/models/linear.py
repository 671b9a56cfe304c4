"""Principal component analysis of the pollutants, and linear regression of PM2.5 on the gases."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.models.moments import Moments, moment_aggregates
from dustline.operators.cleaning import complete_readings
from dustline.schema import GASES, POLLUTANTS

_COMPONENTS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "pollutant": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
        "n": pa.int64(),
    }
)
_FIT_COLUMNS = ("intercept", *(f"b_{gas}" for gas in GASES), "r2")


def _component_rows(moments: Moments) -> Iterator[tuple]:
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    for component, index in enumerate(np.argsort(-eigenvalues, kind="stable"), start=1):
        vector = eigenvectors[:, index]
        dominant_index = np.argmax(np.abs(vector) >= np.abs(vector).max() - 1e-12)
        variance_ratio = float(eigenvalues[index] / len(POLLUTANTS))
        for pollutant, loading in zip(
            POLLUTANTS, vector * np.sign(vector[dominant_index])
        ):
            yield component, pollutant, float(loading), variance_ratio, moments.n


def pollutant_components(measurements: DataFrame) -> DataFrame:
    """Run PCA on the six standardised pollutants, using only rows where all six are present.

    Each component's sign is chosen so that its largest-magnitude loading is positive. The result
    is empty if any pollutant has zero variance.
    """
    readings = complete_readings(measurements, [], POLLUTANTS)
    moments = Moments.from_row(readings.agg(*moment_aggregates(POLLUTANTS)).first())
    rows = (
        list(_component_rows(moments)) if moments and moments.deviations.all() else []
    )
    records = [dict(zip(_COMPONENTS_SCHEMA.names, row)) for row in rows]
    return measurements.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _COMPONENTS_SCHEMA)
    )


def _fit_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fits = np.full((len(batch), len(_FIT_COLUMNS)), np.nan)
        for index, row in enumerate(batch.to_dict("records")):
            moments = Moments.from_row(row)
            fit = moments and moments.fit_last_column()
            if fit and fit.unique:
                fits[index] = fit.intercept, *fit.slopes, fit.r2
        yield batch[["sidoname", "n"]].assign(**dict(zip(_FIT_COLUMNS, fits.T)))


def pm25_regression(measurements: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit an OLS regression of PM2.5 on the four gases per region; rank-deficient fits are null.

    A single aggregation computes the moments, so solver cost is independent of region size.
    """
    columns = (*GASES, "pm25")
    region_moments = (
        complete_readings(
            measurements.where("sidoname IS NOT NULL"), ["sidoname"], columns
        )
        .groupBy("sidoname")
        .agg(*moment_aggregates(columns))
        .where(F.col("n") >= min_rows)
    )
    schema = ", ".join(
        ["sidoname string", "n long", *(f"{name} double" for name in _FIT_COLUMNS)]
    )
    return region_moments.mapInPandas(_fit_regions, schema)
