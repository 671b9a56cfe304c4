"""Daily job that compacts staged CSV files into a Parquet archive and loads the daily table."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from dustline.functions.clock import feed_now
from dustline.functions.parsing import number
from dustline.operators.cleaning import union_snapshots
from dustline.schema import MEASUREMENTS_SCHEMA, build_schema, string_schema
from dustline.sources import csv_texts, files
from dustline.sources.progress import ProgressJournal
from dustline.sources.staging import Staging
from dustline.sources.tables import AppendTable, PartitionedTable
from dustline.sources.workspace import Workspace

log = logging.getLogger(__name__)

# A pending day is compacted from scratch; an outdated day has files that arrived after archiving.
PENDING, OUTDATED = "pending", "outdated"
ARCHIVED = "archived"
LOADED = "loaded"
RETIRED = "retired"

_ARCHIVED_ROWS_SCHEMA = build_schema(
    MEASUREMENTS_SCHEMA, file_path=StringType(), folder_date=DateType()
)
# Archive manifest: one row with the version of each archived file, plus one per overlong record.
_RECEIPTS_SCHEMA = build_schema(
    string_schema(["file_path", "version", "overlong_record"]), folder_date=DateType()
)


class DailyCompaction:
    """Processes each day in three steps: archive it, load it and retire its staged files.

    A journal at ``state_path`` records each day's last completed step. Every step is idempotent,
    so a run resumes where the previous one stopped. Only loaded files are retired. A day with a
    new or rewritten file is reprocessed, and keeps the rows from any files that have since expired.

    Each step processes all eligible days in one batch. If the batch fails, the days are retried
    individually, and the first error is raised once all other days are done.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging: Staging,
        archive: str,
        table: str,
        state_path: str,
    ):
        self.spark = spark
        self.staging = staging
        self.archive = PartitionedTable(
            spark, archive, _ARCHIVED_ROWS_SCHEMA, "folder_date"
        )
        self.table = AppendTable(spark, table)
        self.progress = ProgressJournal(spark, files.join(state_path, "progress"))
        self._receipts = PartitionedTable(
            spark, files.join(state_path, "receipts"), _RECEIPTS_SCHEMA, "folder_date"
        )

    def run(self, days: Sequence[date] | None = None) -> int:
        """Run the remaining steps for ``days`` and return the table's new row count.

        By default, catches up on all unfinished days and all staged days before today.
        """
        if days is None:
            past_days = [
                day for day in self.staging.csv_days() if day < feed_now().date()
            ]
            self._advance(
                [*past_days, *map(date.fromisoformat, self.progress.last_steps())],
                RETIRED,
            )
        else:
            self.advance(days, until=RETIRED)
        row_count = self.table.total()
        log.info("%s now holds %d rows", self.table.location, row_count)
        return row_count

    def advance(self, days: Sequence[date], until: str) -> None:
        """Advance each of ``days`` from its last recorded step up to and including ``until``.

        Raises ``FileNotFoundError``, before anything is written, if a pending day has no CSV file.
        """
        self._require_csv(self._at(days, PENDING))
        self._advance(days, until)

    def reopen(self, days: Sequence[date]) -> None:
        """Mark ``days`` for recompaction using only the currently staged files."""
        self.progress.record(days, PENDING)

    def set_aside(self) -> DataFrame:
        """Return the overlong records quarantined by each day's latest compaction."""
        overlong = self._receipts.read().filter("overlong_record IS NOT NULL")
        return overlong.select("file_path", "overlong_record", "folder_date")

    def day_totals(self) -> DataFrame:
        """Return each day's archive row count, table row count and PM10 control total."""
        archived = self.archive.read().groupBy("folder_date")
        loaded = (
            self.table.read()
            .withColumn("folder_date", F.col("load_id").try_cast("date"))
            .filter("folder_date IS NOT NULL")
            .groupBy("folder_date")
            .agg(
                F.count("*").alias("table_rows"),
                F.sum(number("pm10value")).alias("pm10_sum"),
            )
        )
        return archived.agg(F.count("*").alias("archive_rows")).join(
            loaded, "folder_date", "full"
        )

    def _at(self, days: Sequence[date], *steps: str) -> list[date]:
        last_steps = self.progress.last_steps()
        return sorted(
            {day for day in days if last_steps.get(str(day), PENDING) in steps}
        )

    def _require_csv(self, days: Sequence[date]) -> None:
        if missing_days := sorted(set(days) - set(self.staging.csv_days())):
            raise FileNotFoundError(
                f"no staged CSV file for {', '.join(map(str, missing_days))}"
            )

    def _advance(self, days: Sequence[date], until: str) -> None:
        self._notice_new_files(self._at(days, ARCHIVED, LOADED, RETIRED))
        steps = {
            ARCHIVED: (self._archive, PENDING, OUTDATED),
            LOADED: (self._load, ARCHIVED),
            RETIRED: (self._retire, LOADED),
        }
        errors: dict[date, Exception] = {}
        for step, (run_step, *previous_steps) in steps.items():
            eligible_days = self._at(days, *previous_steps)
            errors |= _run_and_collect_failures(run_step, eligible_days)
            if completed_days := [day for day in eligible_days if day not in errors]:
                self.progress.record(completed_days, step)
                log.info("%s %s", step, ", ".join(map(str, completed_days)))
            if step == until:
                break
        if errors:
            error = errors[min(errors)]
            error.add_note(
                f"these days are unfinished: {', '.join(map(str, sorted(errors)))}"
            )
            raise error

    def _notice_new_files(self, days: Sequence[date]) -> None:
        if staged_days := sorted(set(days) & set(self.staging.csv_days())):
            manifest = self._receipts.partitions(staged_days)
            new_files = self.staging.inventory(staged_days).join(
                manifest, ["file_path", "version"], "left_anti"
            )
            if outdated_days := [
                day for (day,) in new_files.select("folder_date").distinct().collect()
            ]:
                self.progress.record(outdated_days, OUTDATED)

    def _archive(self, days: list[date]) -> None:
        """Publish each day as Parquet, and add its files and overlong records to the manifest.

        The CSV is parsed once into a workspace and validated there before anything is published.
        """
        self._require_csv(days)
        # List files first, so one that arrives mid-run stays out of the manifest and is detected later.
        inventory = self.staging.inventory(days)
        archived_rows = self.archive.partitions(self._at(days, OUTDATED)).dropna(
            subset="file_path"
        )
        expired_file_rows = archived_rows.join(inventory, "file_path", "left_anti")
        with Workspace(self.spark, "compaction") as workspace:
            records = workspace.store(
                union_snapshots(self.staging.records(days), expired_file_rows)
            )
            valid_records = csv_texts.valid_records(records)
            self.archive.check_replaces(valid_records, F.col("folder_date").isin(days))
            self.table.check_replaces(
                _with_load_keys(valid_records), F.col("load_id").isin(*map(str, days))
            )
            self.archive.replace(valid_records)
            self._receipts.replace(
                union_snapshots(inventory, csv_texts.overlong_records(records))
            )

    def _load(self, days: list[date]) -> None:
        self.table.append_loads(_with_load_keys(self.archive.partitions(days)))

    def _retire(self, days: list[date]) -> None:
        loaded_files = self._receipts.partitions(days).filter("version IS NOT NULL")
        for day in days:
            self.staging.retire(day, loaded_files.filter(F.col("folder_date") == day))


def _with_load_keys(df: DataFrame) -> DataFrame:
    """Add the table's key columns to archived rows, using each day's date as its ``load_id``."""
    keys = {
        "load_id": F.expr("string(folder_date)"),
        "collected_date": F.to_date("collected_at"),
    }
    return df.withColumns(keys)


def _run_and_collect_failures(
    run_step: Callable[[list[date]], None], days: list[date]
) -> dict[date, Exception]:
    """Run a step for all ``days``, retrying them individually on failure; return errors by day."""
    try:
        if days:
            run_step(days)
    except Exception as error:
        if len(days) == 1:
            log.error("%s failed: %s", days[0], error)
            return {days[0]: error}
        return {
            day: day_error
            for day in days
            for day_error in _run_and_collect_failures(run_step, [day]).values()
        }
    return {}
