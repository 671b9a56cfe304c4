"""Aggregates whose results do not depend on how the rows were partitioned.

A floating-point mean of 16.025 comes out slightly high or low depending on summation order, and
can then round either way. Decimal sums avoid that but double the cost of a scan. Means are
therefore stored as three *partial aggregates*: the sum of the whole units, the sum of the
billionths and the count. For readings with up to nine decimal places, all three are integers and
sum exactly; higher-precision readings are subject to normal floating-point error. Stored partial
aggregates can be merged later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dustline.functions.parsing import quote_identifier

# Decimal places to which each measure's mean is reported.
DECIMAL_PLACES = {"so2": 4, "co": 3, "o3": 4, "no2": 4, "pm10": 2, "pm25": 2, "khai": 1}
CORRELATION_DECIMAL_PLACES = 3


def partial_mean_column_names(measure: str) -> tuple[str, str, str]:
    """Return the output column names of ``partial_mean_aggregates`` for a measure."""
    return f"{measure}_units", f"{measure}_billionths", f"{measure}_count"


def _partial_mean_sql(measure: str) -> tuple[str, str, str]:
    value = quote_identifier(measure)
    fraction = f"({value} - rint({value})) * 1e9"
    billionths = (
        f"if(rint({value} * 1e9) / 1e9 = {value}, rint({fraction}), {fraction})"
    )
    return f"sum(rint({value}))", f"sum({billionths})", f"count({value})"


def _mean_sql(units: str, billionths: str, count: str) -> str:
    # Use a single division of exact integers so that equal means produce identical doubles.
    return f"""CASE WHEN abs({units}) < 1e290
        THEN try_divide({units} * 1e9 + {billionths}, {count} * 1e9)
        ELSE try_divide({units}, {count}) END"""


def _rounded_mean_sql(units: str, billionths: str, count: str, scale: int) -> str:
    mean = _mean_sql(units, billionths, count)
    total = f"try_cast({units} AS DECIMAL(20)) * 1000000000 + try_cast({billionths} AS DECIMAL(31, 6))"
    # Truncating to nine decimal places never moves a mean across a rounding tie at a smaller scale.
    return f"""CASE WHEN abs({mean}) < 1e6
        THEN round(({total}) DIV greatest({count}, 1), {scale - 9}) / 1e9
        ELSE round({mean}, {scale}) END"""


def exact_mean(measure: str) -> Column:
    """Aggregate a numeric column to its unrounded mean."""
    return F.expr(_mean_sql(*_partial_mean_sql(measure)))


def reported_mean(measure: str) -> Column:
    """Aggregate to ``avg_<measure>``, rounded half away from zero to its ``DECIMAL_PLACES``."""
    return F.expr(
        _rounded_mean_sql(*_partial_mean_sql(measure), DECIMAL_PLACES[measure])
    ).alias(f"avg_{measure}")


def partial_mean_aggregates(measure: str) -> list[Column]:
    """Return the mergeable partial aggregates for a measure's mean."""
    return [
        F.expr(sql).alias(name)
        for sql, name in zip(
            _partial_mean_sql(measure), partial_mean_column_names(measure)
        )
    ]


def merge_partial_means(measure: str) -> list[Column]:
    """Return expressions that sum the partial aggregates of several groups."""
    return [F.sum(name).alias(name) for name in partial_mean_column_names(measure)]


def mean_from_parts(measure: str) -> Column:
    """Compute the unrounded ``avg_<measure>`` from a row's partial aggregates."""
    return F.expr(_mean_sql(*partial_mean_column_names(measure))).alias(
        f"avg_{measure}"
    )


def reported_mean_from_parts(measure: str) -> Column:
    """Compute ``avg_<measure>`` from a row's partial aggregates, rounded like ``reported_mean``."""
    return F.expr(
        _rounded_mean_sql(*partial_mean_column_names(measure), DECIMAL_PLACES[measure])
    ).alias(f"avg_{measure}")


def varies(name: str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct numbers.

    A merged variance is unreliable here: for a constant such as 0.003 it may be just above zero.
    """
    return F.min(name) < F.max(name)


def pearson(left: str, right: str) -> Column:
    """Compute Pearson's r for two columns that are null in the same rows; null if undefined.

    Spark's built-in ``corr`` aggregate raises an error on a constant column in ANSI mode.
    """
    r = F.try_divide(F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right))
    is_defined = varies(left) & varies(right) & r.between(-2, 2)
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
