"""Table maintenance: compact small files and deduplicate rows within each date partition."""

import hashlib
import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.functions.clock import feed_now
from dustline.operators.cleaning import union_snapshots
from dustline.sources import files
from dustline.sources.layout import (
    day_batches,
    repartition_by_day,
    shuffle_bypass_threshold,
    required_task_count,
)
from dustline.sources.progress import ProgressJournal
from dustline.sources.tables import DatedArchive
from dustline.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Spark readers ignore folders whose names start with an underscore.
STATE_FOLDER = "_maintenance"
COPIED, APPLIED = "copied", "applied"

_DAY_FOLDER = re.compile(r"collected_date=(\d{4}-\d\d-\d\d)")
# Deduplication holds full measurement rows, which take three times the memory of parsed readings.
_ROW_SIZE_FACTOR = 3


def compact_table(
    spark: SparkSession, location: str, first_unfinished: date | None = None
) -> list[date]:
    """Compact partitions before ``first_unfinished`` (default: today); return the dates rewritten.

    The table must hold measurements partitioned by ``collected_date``, with no concurrent writes to
    finished days. Each partition is deduplicated and rewritten into as many files as its size
    requires. Partitions whose files are unchanged since their last compaction are not read.

    Compacted rows are first staged in the table's ``_maintenance`` folder. If a run fails while
    overwriting a partition, the next run recovers it from the staged copy.
    """
    table = DatedArchive(spark, location)
    state_path = files.join(location, STATE_FOLDER)
    compaction_journal = ProgressJournal(spark, files.join(state_path, "days"))
    copy_journal = ProgressJournal(
        spark, files.join(state_path, "copies"), final_step=APPLIED
    )
    fingerprints = compaction_journal.last_steps()
    cutoff = first_unfinished or feed_now().date()
    days = [
        d
        for d in _list_partition_dates(table)
        if d < cutoff and fingerprints.get(str(d)) != _partition_fingerprint(table, d)
    ]
    pending_names = copy_journal.units_at(COPIED)
    pending_copies = [
        DatedArchive(spark, files.join(state_path, name)) for name in pending_names
    ]
    days = sorted(
        {
            *days,
            *(day for copy in pending_copies for day in _list_partition_dates(copy)),
        }
    )
    if not days:
        return []
    _validate_columns(table, days)

    workspace = Workspace(spark, "copy", below=state_path)
    staged_copy = DatedArchive(spark, workspace.path())
    df = union_snapshots(
        table.partitions(days), *(copy.read() for copy in pending_copies)
    )
    _write_deduplicated(df, staged_copy)
    copy_journal.record([workspace.name], COPIED)
    table.replace(staged_copy.read(), compact=False)
    copy_journal.record([*pending_names, workspace.name], APPLIED)
    workspace.discard()
    for day in days:
        compaction_journal.record([day], _partition_fingerprint(table, day))
    log.info("tidied %s in %s", ", ".join(map(str, days)), location)
    return days


def _write_deduplicated(df: DataFrame, target: DatedArchive) -> None:
    """Write the distinct rows, repartitioned so that each partition fits in a task's memory."""
    row_counts = target.rows_per_partition(df)
    bypass_threshold = shuffle_bypass_threshold(target.spark)
    partition_counts = {
        day: _estimate_partition_count(count, bypass_threshold)
        for day, count in row_counts.items()
    }
    for batch in day_batches(target.spark, partition_counts):
        batch_df = df.filter(F.col("collected_date").isin(*map(str, batch)))
        repartitioned_df = repartition_by_day(
            batch_df, "collected_date", df.columns, batch
        )
        target.replace(repartitioned_df.distinct(), compact=False)


def _estimate_partition_count(row_count: int, bypass_threshold: int) -> int:
    """Return a day's shuffle partition count, capped at ``bypass_threshold`` where feasible."""
    target_count = required_task_count(row_count * _ROW_SIZE_FACTOR)
    return (
        min(target_count, bypass_threshold)
        if required_task_count(row_count) <= bypass_threshold
        else target_count
    )


def _list_partition_dates(table: DatedArchive) -> list[date]:
    matches = map(_DAY_FOLDER.fullmatch, files.list_names(table.spark, table.location))
    return [date.fromisoformat(match[1]) for match in matches if match]


def _validate_columns(table: DatedArchive, days: list[date]) -> None:
    """Raise if a partition has columns outside the table schema, which a rewrite would drop."""
    existing_days = set(days) & set(_list_partition_dates(table))
    if paths := [
        files.join(table.location, f"collected_date={day}") for day in existing_days
    ]:
        stored_columns = (
            table.spark.read.option("mergeSchema", "true").parquet(*paths).columns
        )
        if extra_columns := {name.lower() for name in stored_columns} - set(
            table.schema.names
        ):
            raise ValueError(
                f"{table.location} has columns that are not the feed's: {extra_columns}"
            )


def _partition_fingerprint(table: DatedArchive, day: date) -> str:
    """Return a hash of the partition's file names, which change with every write."""
    path = files.join(table.location, f"collected_date={day}")
    file_names = files.list_names(table.spark, path)
    if any("=" in name for name in file_names):
        raise ValueError(
            f"{path} is partitioned further, and merging it would undo that"
        )
    return hashlib.sha256("/".join(file_names).encode()).hexdigest()[:32]
