"""Source apportionment of particulates by non-negative matrix factorisation.

Each row's six readings are modelled as a non-negative mixture of a few fixed source profiles
(Paatero and Tapper, 1994). Only the proportions within a row carry information about the profiles,
so the model is fitted to those, and an outlier has no more weight than any other row. The fit uses
alternating least squares: tasks solve for their rows' source strengths and accumulate small normal
equations, which are then solved for the profiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.operators.cleaning import complete_readings, with_readings
from dustline.schema import PARTICULATES, POLLUTANTS
from dustline.sources.workspace import Workspace

# Each source is named after the dominant (marker) pollutant in its profile.
SOURCE_OF_MARKER = {
    "so2": "industry",
    "co": "combustion",
    "o3": "photochemistry",
    "no2": "combustion",
    "pm10": "blown-in dust",
    "pm25": "fine aerosol",
}
UNATTRIBUTED = "unattributed"

_MAX_STEPS = 500
_MOMENTUM = 0.7


@dataclass(frozen=True)
class SourceProfiles:
    """Fitted source profiles.

    ``shapes`` has one row per source, in units of each pollutant's typical level (``scales``).
    """

    scales: np.ndarray
    shapes: np.ndarray

    @property
    def names(self) -> list[str]:
        """The name of each source. Names are not necessarily unique."""
        return [
            SOURCE_OF_MARKER[POLLUTANTS[marker]]
            for marker in self.shapes.argmax(axis=1)
        ]

    def unmix(self, readings: np.ndarray) -> np.ndarray:
        """Estimate each source's strength in each row from the non-NaN readings.

        Rows with fewer readings than sources get all zeros.
        """
        strengths = np.zeros((len(readings), len(self.shapes)))
        is_present = ~np.isnan(readings)
        patterns = np.packbits(is_present, axis=1)[:, 0]
        for pattern in np.unique(patterns):
            row_mask = patterns == pattern
            column_mask = is_present[row_mask.argmax()]
            if column_mask.sum() >= len(self.shapes):
                scaled = readings[row_mask][:, column_mask] / self.scales[column_mask]
                strengths[row_mask] = non_negative_least_squares(
                    scaled, self.shapes[:, column_mask]
                )
        return strengths


def non_negative_least_squares(targets: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the best-fitting non-negative weights of the ``basis`` rows for each target row.

    The optimum is the unconstrained fit on some subset of the basis, so an exhaustive search over
    subsets is exact. Intended for a basis with few rows.
    """
    # Use one row per source so that every operation is vectorised along the long axis.
    gram = basis @ basis.T
    projected = basis @ targets.T
    best_weights = np.zeros_like(projected)
    best_gain = np.zeros(len(targets))
    for size in range(1, len(basis) + 1):
        for subset in map(list, combinations(range(len(basis)), size)):
            inverse = np.zeros_like(gram)
            inverse[np.ix_(subset, subset)] = np.linalg.pinv(
                gram[np.ix_(subset, subset)]
            )
            weights = inverse @ projected
            gain = (weights * projected).sum(axis=0)
            is_better = (gain > best_gain) & (weights.min(axis=0) >= 0)
            best_weights = np.where(is_better, weights, best_weights)
            best_gain = np.where(is_better, gain, best_gain)
    return best_weights.T


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray], *shape: int
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``df`` and sum the resulting small matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (batch_fn(np.column_stack(batch.columns)) for batch in batches)
        yield pa.record_batch({"cells": [sum(partials, np.zeros(shape)).ravel()]})

    sum_exprs = ", ".join(f"sum(cells[{index}])" for index in range(np.prod(shape)))
    partition_sums = df.mapInArrow(sum_partition, "cells array<double>")
    return np.reshape(
        partition_sums.selectExpr(f"array({sum_exprs})").first()[0], shape
    )


def _to_proportions(df: DataFrame, scales: np.ndarray) -> DataFrame:
    """Scale the readings and normalise each row to sum to 1, clipping negative readings to zero."""
    row_max = F.greatest(*POLLUTANTS)
    scaled_cols = [
        F.greatest(n, F.lit(0.0)) / row_max / float(s)
        for n, s in zip(POLLUTANTS, scales)
    ]
    scaled_df = df.where(row_max > 0).select(*scaled_cols).toDF(*POLLUTANTS)
    total = sum(map(F.col, POLLUTANTS))
    return scaled_df.select(*((F.col(name) / total).alias(name) for name in POLLUTANTS))


def _init_profiles(proportions: DataFrame, sources: int) -> np.ndarray:
    """Select the most distinct candidates as initial profiles, by successive projection.

    Each pollutant has one candidate: the mean composition, weighted towards rows where that
    pollutant is elevated.
    """
    moments = [F.array(*map(moment, POLLUTANTS)) for moment in (F.avg, F.stddev_pop)]
    means, stddevs = np.array(proportions.agg(*moments).first())

    def compute_weighted_sums(rows: np.ndarray) -> np.ndarray:
        # The weight saturates beyond 1.5 standard deviations, so one row cannot create a source.
        shifted_z_scores = (rows - means) / (stddevs + 1e-6) - 1.5
        return (1 + np.tanh(2 * shifted_z_scores)).T @ rows

    candidates = _sum_over_batches(
        proportions, compute_weighted_sums, len(POLLUTANTS), len(POLLUTANTS)
    )
    candidates /= candidates.sum(axis=1, keepdims=True)
    residuals, selected = candidates.copy(), []
    while len(selected) < sources and np.linalg.norm(residuals) > 1e-4:
        selected.append(np.linalg.norm(residuals, axis=1).argmax())
        direction = residuals[selected[-1]] / np.linalg.norm(residuals[selected[-1]])
        residuals -= np.outer(residuals @ direction, direction)
    return candidates[selected]


def _refit_profiles(
    proportions: DataFrame, profiles: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return updated unit-norm profiles and their relative squared error on ``proportions``."""

    def compute_cross_products(rows: np.ndarray) -> np.ndarray:
        augmented = np.hstack([non_negative_least_squares(rows, profiles), rows])
        return augmented.T @ augmented

    num_sources = len(profiles)
    size = len(profiles) + len(POLLUTANTS)
    sums = _sum_over_batches(proportions, compute_cross_products, size, size)
    # Regularise slightly towards the current profiles so that an unused profile stays unchanged.
    ridge = 1e-9 * np.trace(sums)
    gram = sums[:num_sources, :num_sources]
    projected = sums[:num_sources, num_sources:]
    cholesky_factor = np.linalg.cholesky(gram + ridge * np.eye(num_sources))
    updated = non_negative_least_squares(
        np.linalg.solve(cholesky_factor, projected + ridge * profiles).T,
        cholesky_factor,
    ).T
    explained = np.sum(updated * (2 * projected - gram @ updated)) / np.trace(
        sums[num_sources:, num_sources:]
    )
    updated = np.where(updated.any(axis=1, keepdims=True), updated, profiles)
    return _normalise_rows(updated), 1 - explained


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_until_converged(
    proportions: DataFrame, profiles: np.ndarray, tolerance: float
) -> np.ndarray:
    """Refit the unit-norm ``profiles`` until the loss improves by less than ``tolerance``.

    Successive updates point in similar directions, so momentum saves about half of the passes over
    the data. An iteration that increases the loss is retried without momentum.
    """
    lookahead, previous_loss = profiles, np.inf
    for _ in range(_MAX_STEPS):
        updated, loss = _refit_profiles(proportions, lookahead)
        if loss > previous_loss and lookahead is not profiles:
            lookahead = profiles
        elif previous_loss - loss < tolerance:
            return updated
        else:
            lookahead = _normalise_rows(
                np.maximum(updated + _MOMENTUM * (updated - profiles), 0)
            )
            profiles, previous_loss = updated, loss
    raise RuntimeError(f"the source profiles did not converge in {_MAX_STEPS} steps")


def learn_profiles(
    measurements: DataFrame, sources: int = 4, tolerance: float = 5e-5
) -> SourceProfiles:
    """Fit up to ``sources`` profiles to the rows that have all six readings.

    Fitting stops when an iteration improves the explained fraction by less than ``tolerance``.
    Each pollutant is scaled by its geometric mean, which is robust to outliers.
    """
    with Workspace(measurements.sparkSession, "profiles") as workspace:
        complete_df = workspace.store(complete_readings(measurements, []))
        geometric_means = complete_df.agg(
            *(F.exp(F.avg(F.log(name))) for name in POLLUTANTS)
        ).first()
        scales = np.array([float(f"{mean or 1:.6g}") for mean in geometric_means])
        if not any(geometric_means):
            return SourceProfiles(scales, np.zeros((0, len(POLLUTANTS))))
        proportions = _to_proportions(complete_df, scales)
        profiles = _fit_until_converged(
            proportions,
            _normalise_rows(_init_profiles(proportions, sources)),
            tolerance,
        )
    order = np.argsort(-profiles.argmax(axis=1), kind="stable")
    return SourceProfiles(scales, profiles[order].round(6))


def apportion(measurements: DataFrame, profiles: SourceProfiles) -> DataFrame:
    """Apportion mean PM10 and PM2.5 among sources for each region and collection date.

    Each output row holds one source's contributions and its profile. Measured values are split in
    proportion to the modelled contributions, so a day's contributions sum to its mean. Values that
    no source explains are assigned to ``unattributed`` (source 0).
    """
    source_ids = range(len(profiles.shapes) + 1)
    contribution_cols = [
        f"{name}_{source_id}" for name in PARTICULATES for source_id in source_ids
    ]

    @F.pandas_udf(", ".join(f"{col_name} double" for col_name in contribution_cols))
    def split_by_source(readings: pd.DataFrame) -> pd.DataFrame:
        strengths = profiles.unmix(readings.to_numpy(float))
        columns = []
        for name in PARTICULATES:
            modelled = strengths * profiles.shapes[:, POLLUTANTS.index(name)]
            total = modelled.sum(axis=1, keepdims=True)
            fractions = np.hstack(
                [total == 0, modelled / np.where(total == 0, 1, total)]
            )
            columns.append(fractions * readings[[name]].to_numpy(float))
        return pd.DataFrame(np.hstack(columns), columns=contribution_cols)

    group_keys = ["sidoname", "collected_date"]
    daily_means = (
        with_readings(
            measurements, ["sidoname", F.to_date("collected_at").alias(group_keys[1])]
        )
        .select(
            *group_keys,
            *PARTICULATES,
            split_by_source(F.struct(*POLLUTANTS)).alias("parts"),
        )
        .select(*group_keys, *PARTICULATES, "parts.*")
        .groupBy(*group_keys)
        .agg(*(F.avg(name).alias(name) for name in (*PARTICULATES, *contribution_cols)))
        .dropna(how="all", subset=list(PARTICULATES))
    )

    source_names = [UNATTRIBUTED, *profiles.names]
    unscaled_profiles = [
        [None] * len(POLLUTANTS),
        *(profiles.shapes * profiles.scales).tolist(),
    ]
    source_structs = [
        F.struct(
            F.lit(source_id).alias("source_id"),
            F.lit(source_names[source_id]).alias("source"),
            *(F.col(f"{name}_{source_id}").alias(name) for name in PARTICULATES),
            *(
                F.try_divide(f"{n}_{source_id}", n).alias(f"{n}_share")
                for n in PARTICULATES
            ),
            *(
                F.lit(amount).cast("double").alias(f"profile_{name}")
                for name, amount in zip(POLLUTANTS, unscaled_profiles[source_id])
            ),
        )
        for source_id in source_ids
    ]
    return daily_means.select(*group_keys, F.inline(F.array(*source_structs)))
