"""Streaming versions of the hourly ingestion and daily compaction jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructType

from dustline.schema import MEASUREMENTS_SCHEMA, build_schema
from dustline.session import repartition_for_parsing
from dustline.sources import csv_texts, feed
from dustline.sources.tables import AppendTable, PartitionedTable
from dustline.sources.workspace import Workspace
from dustline.streaming.runner import build_load_id, start_stream

_INGESTED_SCHEMA = StructType(
    [*build_schema(response_id=LongType()), *MEASUREMENTS_SCHEMA]
)
_COMPACTED_SCHEMA = build_schema(
    MEASUREMENTS_SCHEMA, file_path=StringType(), folder_date=DateType()
)


def ingested_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the output table of ``start_ingest``: measurements with their response ID."""
    return AppendTable(spark, location, _INGESTED_SCHEMA)


def start_ingest(
    responses: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the items of every valid response to ``output`` exactly once.

    Invalid responses go to ``quarantine``. Each micro-batch gets a load ID derived from the
    checkpoint and batch ID, so replays are idempotent and two streams can share a table.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        load_id = build_load_id(checkpoint, batch_id)
        quarantine_table = AppendTable(
            spark, quarantine, feed.UNUSABLE_RESPONSES_SCHEMA
        )
        with Workspace(spark, "ingest") as workspace:
            parsed_df = feed.materialize_parsed_responses(
                repartition_for_parsing(batch_df), workspace
            )
            ingested_table(spark, output).append(
                feed.measurement_rows(parsed_df), load_id
            )
            quarantine_table.append(feed.unusable_responses(parsed_df), load_id)

    return start_stream(responses, write_batch, checkpoint, every)


def compacted_archive(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the output table of ``start_compaction``: measurements by day, with source paths."""
    return PartitionedTable(spark, location, _COMPACTED_SCHEMA, "folder_date")


def start_compaction(
    staged: DataFrame, archive: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally compact staged files into ``archive``, no matter how late they arrive.

    Only the daily partitions that received files are rewritten. Archived rows are merged with the
    new files, so no CSV is parsed twice. A redelivered file replaces its earlier rows. Records
    with more fields than their header are dropped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = csv_texts.valid_records(
            csv_texts.parse_staged_records(repartition_for_parsing(batch_df))
        )
        compacted_archive(batch_df.sparkSession, archive).upsert(
            valid_df, ["file_path"]
        )

    return start_stream(staged, write_batch, checkpoint, every)
