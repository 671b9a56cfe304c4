"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Matches the one or two rows whose cumulative range [earlier, earlier + count] covers the midpoint.
_CONTAINS_MEDIAN_SQL = "2 * earlier <= total AND total <= 2 * (earlier + count)"


def _count_before(keys: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(window) - F.col("count")


def exact_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of ``value_col`` per key, weighted by ``count``, as ``output_col``.

    Values are first counted in log-scale buckets about 0.1% wide to locate the median, and only
    the matching buckets are sorted. For an even count, the result is the mean of the two middle
    values. ``histogram`` is read twice, so it should be materialized.
    """
    bucket = F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * 1000)
    bucketed = histogram.select(*keys, value_col, "count", bucket.alias("band"))
    count_columns = {
        "earlier": _count_before(keys, "band"),
        "total": F.sum("count").over(Window.partitionBy(*keys)),
    }
    median_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumns(count_columns)
        .filter(_CONTAINS_MEDIAN_SQL)
        .drop("count")
    )
    return (
        bucketed.join(median_buckets, [*keys, "band"])
        .withColumn(
            "earlier", F.col("earlier") + _count_before([*keys, "band"], value_col)
        )
        .filter(_CONTAINS_MEDIAN_SQL)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
