"""Report jobs that read a measurement table by name or location and save their results."""

import logging
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from importlib import resources

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dustline.functions.clock import feed_now
from dustline.functions.parsing import quote_identifier, register_sql_functions
from dustline.operators import overview
from dustline.operators.charts import standard_charts
from dustline.operators.cleaning import parse_measurements
from dustline.schema import DEFAULT_REGION
from dustline.sources import files
from dustline.sources.tables import open_table

log = logging.getLogger(__name__)

STANDARD_REPORTS_SQL = (
    resources.files(__package__).joinpath("standing_reports.sql").read_text("utf-8")
)

_REPORT_HEADING = re.compile(r"^-- report: *(\w+)\s*?$", re.MULTILINE)


def register_temp_views(measurements: DataFrame, name: str) -> None:
    """Register temp views of the raw rows as ``name`` and the parsed rows as ``<name>_typed``."""
    register_sql_functions(measurements.sparkSession)
    measurements.createOrReplaceTempView(name)
    parse_measurements(measurements).createOrReplaceTempView(f"{name}_typed")


def _save_results(
    spark: SparkSession, results: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Write the results concurrently to new folders under ``output_path`` and read them back."""

    @inheritable_thread_target(spark)
    def save_result(name: str) -> DataFrame:
        location = files.join(output_path, name)
        results[name].write.parquet(location)
        return spark.read.schema(results[name].schema).parquet(location)

    with ThreadPoolExecutor(len(results)) as pool:
        return dict(zip(results, pool.map(save_result, results)))


def run_sql_script(
    spark: SparkSession,
    script: str,
    table: str,
    output_path: str,
    region: str = DEFAULT_REGION,
) -> dict[str, DataFrame]:
    """Run the queries in a SQL ``script`` and save each result under its report name.

    Each query must follow a ``-- report: <name>`` line and may use the parameters ``:table`` and
    ``:region``. All queries are analysed before the first result is written.
    """
    _, *parts = _REPORT_HEADING.split(script)
    statements = dict(zip(parts[::2], parts[1::2]))
    if not statements or 2 * len(statements) < len(parts):
        raise ValueError(
            "each query needs a line '-- report: <name>' with a name of its own"
        )
    register_sql_functions(spark)
    view_name = f"measurements_{uuid.uuid4().hex}"
    open_table(spark, table).createTempView(view_name)
    try:
        parameters = {"table": view_name, "region": region}
        results = {
            name: spark.sql(query, parameters) for name, query in statements.items()
        }
        return _save_results(spark, results, output_path)
    finally:
        spark.catalog.dropTempView(view_name)


def save_standard_reports(
    spark: SparkSession, table: str, output_path: str, region: str = DEFAULT_REGION
) -> dict[str, DataFrame]:
    """Run the six standard SQL reports against ``table`` and save each under its name."""
    return run_sql_script(spark, STANDARD_REPORTS_SQL, table, output_path, region)


def unpivot_report(report_df: DataFrame) -> DataFrame:
    """Unpivot a saved report to one row per cell: row number (``place``), column, typed value."""
    value_columns = {
        "text_value": "string",
        "number_value": "double",
        "time_value": "timestamp_ntz",
    }

    def build_cell_expr(name: str, dtype: str) -> str:
        value_type = dtype if dtype in value_columns.values() else "double"
        source_by_type = {value_type: quote_identifier(name)}
        value_exprs = (
            f"{source_by_type.get(cast_type, 'NULL')}::{cast_type} AS {alias}"
            for alias, cast_type in value_columns.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(value_exprs)})"

    # Reports are small summaries, so a single-partition window is acceptable.
    row_number_expr = (
        "bigint(row_number() OVER (ORDER BY _metadata.file_name, _metadata.row_index))"
    )
    cell_exprs = ", ".join(build_cell_expr(*column) for column in report_df.dtypes)
    numbered_df = report_df.selectExpr(f"{row_number_expr} AS _place", "*")
    return numbered_df.selectExpr("_place AS place", f"inline(array({cell_exprs}))")


def save_chart_data(
    spark: SparkSession, table: str, output_path: str, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Log the row and column counts of ``table``, then save the data for its three charts.

    Lookback windows end at ``as_of``, which defaults to the current time in the feed's time zone.
    """
    measurements = open_table(spark, table)
    stats = overview.table_stats({table: measurements}).first()
    log.info(
        "%s has %d rows and %d columns", table, stats.row_count, stats.column_count
    )
    return _save_results(
        spark, standard_charts(measurements, as_of or feed_now()), output_path
    )
