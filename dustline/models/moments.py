"""First and second moments, used as sufficient statistics for the linear models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from dustline.functions.stats import varies

# Relative eigenvalue threshold below which a correlation matrix is treated as singular.
_RANK_TOLERANCE = 1e-11


def moment_aggregates(columns: Sequence[str], bounded: bool = False) -> list[Column]:
    """Build the aggregate expressions for ``Moments.from_row``. Columns must not contain nulls.

    If the values are known to be ``bounded``, covariances are computed from sums of products. This
    is several times cheaper than online covariance, but loses precision when a column's mean is
    much larger than its standard deviation.
    """

    def covariance(a: str, b: str) -> Column:
        covariance_sql = f"sum({a} * {b}) / count(*) - avg({a}) * avg({b})"
        return F.expr(covariance_sql) if bounded else F.covar_pop(a, b)

    pairs = combinations_with_replacement(columns, 2)
    return [
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*map(varies, columns)).alias("varying"),
        F.array(*(covariance(a, b) for a, b in pairs)).alias("covariances"),
    ]


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. If ``unique`` is false, this is the minimum-norm solution."""

    intercept: float
    slopes: np.ndarray
    r2: float | None
    unique: bool


@dataclass(frozen=True)
class Moments:
    """The row count, means and covariance matrix of a set of columns."""

    n: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping) -> "Moments | None":
        """Parse a ``moment_aggregates`` row; return None on empty input or numeric overflow."""
        means = np.array(row["means"], float)
        upper_values = np.array(row["covariances"], float)
        if not (np.isfinite(means).all() and np.isfinite(upper_values).all()):
            return None
        covariance = np.zeros((len(means), len(means)))
        upper = np.triu_indices(len(means))
        covariance[upper] = covariance.T[upper] = upper_values
        has_variance = np.array(row["varying"], bool)
        return cls(row["n"], means, covariance * np.outer(has_variance, has_variance))

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations; exactly zero for a constant column."""
        return np.sqrt(np.diag(self.covariance).clip(min=0))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix; entries involving a constant column are zero."""
        scale = np.where(self.deviations > 0, self.deviations, 1)
        return self.covariance / np.outer(scale, scale)

    def fit_last_column(self) -> LinearFit:
        """Regress the last column on the others.

        The normal equations are solved on standardised variables, since gas and particulate
        readings differ by four orders of magnitude.
        """
        feature_corr = self.correlation[:-1, :-1]
        target_corr = self.correlation[:-1, -1]
        weights, _, rank, _ = np.linalg.lstsq(
            feature_corr, target_corr, rcond=_RANK_TOLERANCE
        )
        stddevs = self.deviations
        slopes = weights * stddevs[-1] / np.where(stddevs[:-1] > 0, stddevs[:-1], 1)
        return LinearFit(
            intercept=float(self.means[-1] - slopes @ self.means[:-1]),
            slopes=slopes,
            r2=float(weights @ target_corr) if stddevs[-1] > 0 else None,
            unique=bool(rank == len(slopes)),
        )
