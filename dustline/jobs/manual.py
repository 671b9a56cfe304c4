"""Manual ingestion jobs: five-column extracts loaded via a CSV export, and ad hoc snapshots."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dustline.operators.cleaning import with_collection_time
from dustline.schema import MANUAL_COLUMNS, MANUAL_ROWS_SCHEMA
from dustline.sources import feed
from dustline.sources.csv_files import export_csv, read_csv
from dustline.sources.tables import AppendTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ManualIngestResult:
    """Metrics from a manual ingest, including the table's row count after the load."""

    responses: int
    unusable: int
    truncated: int
    items: int
    table_rows: int


def run_manual_ingest(
    responses: DataFrame, export_path: str, table: str
) -> ManualIngestResult:
    """Export five fields of every usable item as spreadsheet-readable CSV, then load that CSV.

    ``export_path`` must not exist yet. Status and item counts are collected during the export.
    """
    spark = responses.sparkSession
    observation = Observation()
    parsed_df = feed.parse_responses(
        responses, feed.item_schema(MANUAL_COLUMNS)
    ).observe(
        observation,
        F.count("*").alias("responses"),
        F.count_if(~F.col("usable")).alias("unusable"),
        F.count_if(F.col("status") == "truncated").alias("truncated"),
        F.expr("coalesce(sum(if(usable, item_count, 0)), 0)").alias("items"),
    )
    export_csv(feed.measurement_rows(parsed_df).select(*MANUAL_COLUMNS), export_path)

    target = AppendTable(spark, table, MANUAL_ROWS_SCHEMA)
    target.append(read_csv(spark, export_path, MANUAL_ROWS_SCHEMA))
    result = ManualIngestResult(**observation.get, table_rows=target.total())
    log.info("manual ingest into %s: %s", table, result)
    return result


def append_snapshot(
    snapshot: DataFrame, table: str, collected_at: datetime | None = None
) -> int:
    """Append a snapshot to a measurement table and return the table's new row count.

    The snapshot may have a subset of the feed columns: they are aligned by name, and missing ones
    are filled with null. Rows are timestamped with ``collected_at`` (default: the current time).
    """
    target = AppendTable(snapshot.sparkSession, table)
    target.append(with_collection_time(snapshot, collected_at))
    row_count = target.total()
    log.info("%s now holds %d rows", table, row_count)
    return row_count
