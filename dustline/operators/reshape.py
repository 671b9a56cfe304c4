"""Shared DataFrame reshaping helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    variable_column: str = "pollutant",
) -> DataFrame:
    """Unpivot per-measure struct columns into one row per measure and flatten the struct fields.

    Analyses stay in wide format until their last step, so keys are shuffled once, not per measure.
    """
    unpivoted = df.unpivot(list(keys), list(measures), variable_column, "_fields")
    return unpivoted.select(*keys, variable_column, "_fields.*")


def generate_integer_range(df: DataFrame, column: str, block: int = 1000) -> DataFrame:
    """Generate one row per integer from the minimum to the maximum of ``column``, inclusive.

    The range is exploded in blocks so that an extreme outlier cannot create an oversized array.
    """
    bounds = df.agg(F.min(column).alias("low"), F.max(column).alias("high"))
    block_starts = bounds.withColumn(
        "start", F.explode(F.sequence("low", "high", F.lit(block)))
    )
    block_values = F.sequence("start", F.least(F.col("start") + (block - 1), "high"))
    return block_starts.select(F.explode(block_values).alias(column))
