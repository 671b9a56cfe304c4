"""SparkSession setup and helpers for configuration, caching and repartitioning."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings affect performance only, not results.
TUNING_CONFIG = {
    # Measurements compress to about 11 bytes per row and staged files are a few kilobytes. The
    # default 4 MB open cost would leave cores idle on the former and create tiny tasks for the latter.
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen exceeds that limit
    # when parsing many columns, which is several times slower than running the operators separately.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Aggregation buffers for the moments of six pollutants exceed the default limit of 100 fields.
    "spark.sql.codegen.maxFields": "200",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned session with the Spark UI disabled. Any other session gives the same results."""
    builder = SparkSession.builder.appName("dustline")
    if master:
        builder = builder.master(master)
    ui_settings = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    spark = builder.config(map={**ui_settings, **(settings or {})}).getOrCreate()
    set_defaults(spark, TUNING_CONFIG)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` with ``set_defaults`` and revert them on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    # Let AQE coalesce partitions; otherwise a cached shuffle keeps all of them, however small.
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with default_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a freshly scanned DataFrame across all cores before expensive parsing.

    XML and CSV payloads compress so well that a single input split can take minutes to parse.
    The shuffle only happens if at least half the cores would be idle, so large inputs skip it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    active_tasks = df.rdd.getNumPartitions()
    if active_tasks <= num_cores:
        # A small Parquet file has a single row group, so one task reads it regardless of splits.
        active_tasks = min(active_tasks, len(df.inputFiles()) or active_tasks)
    return df.repartition(num_cores) if 2 * active_tasks <= num_cores else df
