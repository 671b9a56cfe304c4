"""Split measurements into accepted and quarantined rows."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.operators.cleaning import with_failure_reasons
from dustline.sources.layout import unsorted_writes

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """Validation outputs read from storage. Quarantined rows keep all columns, plus ``reasons``."""

    accepted: DataFrame
    quarantine: DataFrame


def validate_rows(measurements: DataFrame, output_path: str) -> ValidationResult:
    """Write accepted and quarantined rows in one pass, as partitions of a new ``output_path``.

    Raises ``RuntimeError`` if the written row count does not match the input row count.
    """
    outcome = F.when(F.col("reasons") == "", "accepted").otherwise("quarantine")
    validated_df = with_failure_reasons(measurements).withColumn("outcome", outcome)
    with unsorted_writes(measurements.sparkSession):
        validated_df.write.partitionBy("outcome").parquet(str(output_path))

    stored_df = measurements.sparkSession.read.schema(validated_df.schema).parquet(
        str(output_path)
    )
    output_counts = dict(stored_df.groupBy("outcome").count().collect())
    input_count = measurements.count()
    if sum(output_counts.values()) != input_count:
        raise RuntimeError(
            f"{input_count} rows went in, but {output_path} holds {output_counts}"
        )
    log.info("validated %d rows: %s", input_count, output_counts)
    return ValidationResult(
        stored_df.filter("outcome = 'accepted'").drop("outcome", "reasons"),
        stored_df.filter("outcome = 'quarantine'").drop("outcome"),
    )
