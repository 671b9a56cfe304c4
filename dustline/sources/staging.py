"""Staging areas that store measurements as CSV until the daily job compacts them."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType

from dustline.functions.clock import truncate_to_hour
from dustline.schema import FEED_TAGS, MEASUREMENTS_SCHEMA, build_schema, string_schema
from dustline.session import repartition_for_parsing
from dustline.sources import csv_texts, files
from dustline.sources.csv_files import csv_reader, csv_writer
from dustline.sources.layout import unsorted_writes
from dustline.sources.progress import ProgressJournal
from dustline.sources.tables import PartitionedTable, align_to_schema, empty_dataframe
from dustline.sources.workspace import Workspace

RETIRED_MARKER = "_RETIRED"
BEGUN = "begun"
STAGED = "staged"
LOADED = "loaded"

# An open CSV file needs only a small buffer, so a task can keep ten days of hourly files open.
_MAX_OPEN_HOURS = 256
_HOUR_PARTITION_FIELDS = {"collected_date": DateType(), "collected_hour": IntegerType()}
_HOURLY_CSV_SCHEMA = build_schema(
    string_schema([*FEED_TAGS, "collected_at"]), **_HOUR_PARTITION_FIELDS
)
_HOURLY_ROWS_SCHEMA = build_schema(MEASUREMENTS_SCHEMA, **_HOUR_PARTITION_FIELDS)
_HOURLY_RECORDS_SCHEMA = build_schema(
    MEASUREMENTS_SCHEMA,
    folder_date=DateType(),
    file_path=StringType(),
    overlong_record=StringType(),
)


class Staging(Protocol):
    """The staging area interface used by the daily job."""

    def csv_days(self) -> list[date]:
        """Return the days that have at least one CSV file, in ascending order."""

    def inventory(self, days: Sequence[date]) -> DataFrame:
        """List the current files for ``days`` as ``folder_date``, ``file_path`` and ``version``.

        A file's version changes when it is rewritten. File contents are not read.
        """

    def records(self, days: Sequence[date]) -> DataFrame:
        """Read the records for ``days``, with the columns of ``csv_texts.parse_staged_records``."""

    def retire(self, day: date, loaded_files_df: DataFrame) -> None:
        """Release a day's files for cleanup if their ``file_path`` is in ``loaded_files_df``."""


def _parse_folder_dates(names: Iterable[str], prefix: str = "") -> list[date]:
    """Parse dates from folder names of the form ``<prefix>YYYY-MM-DD``, skipping other names."""
    days = []
    for name in names:
        try:
            day = date.fromisoformat(name.removeprefix(prefix))
        except ValueError:
            continue
        if name == f"{prefix}{day}":
            days.append(day)
    return days


def _file_path_suffix(segment_count: int) -> Column:
    return F.substring_index("_metadata.file_path", "/", -segment_count).alias(
        "file_path"
    )


def _as_staged_files(text_df: DataFrame) -> DataFrame:
    return text_df.select(_file_path_suffix(2), F.col("value").alias("file_text"))


def _list_csv_files(
    spark: SparkSession, folders: list[str], segment_count: int
) -> DataFrame:
    """List CSV files, identifying each by the last ``segment_count`` segments of its path."""
    files_df = spark.read.load(
        folders, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    version = F.concat_ws("/", "length", F.unix_millis("modificationTime")).alias(
        "version"
    )
    day = F.regexp_extract("file_path", r"(\d{4}-\d\d-\d\d)/", 1).try_cast("date")
    return (
        files_df.select(_file_path_suffix(segment_count), version)
        .withColumn("folder_date", day)
        .dropna()
    )


def _record_retired_files(loaded_files_df: DataFrame, location: str) -> None:
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    loaded_files_df.select(decoded_path).write.mode("append").text(location)


class DayFolders:
    """CSV files that an external system writes to ``<location>/YYYY-MM-DD/``.

    This library does not own or delete the files. Retiring a day writes a text manifest of its
    loaded files to its ``_RETIRED`` subfolder. The owner may expire those, but not later arrivals.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def _folder(self, day: date) -> str:
        return files.join(self.location, str(day))

    def csv_days(self) -> list[date]:
        days = _parse_folder_dates(files.list_names(self.spark, self.location))
        return [
            day
            for day in days
            if files.glob_exists(self.spark, f"{self._folder(day)}/*.csv")
        ]

    def inventory(self, days: Sequence[date]) -> DataFrame:
        return _list_csv_files(self.spark, [self._folder(day) for day in days], 2)

    def records(self, days: Sequence[date]) -> DataFrame:
        folders = [self._folder(day) for day in days]
        text_df = self.spark.read.text(folders, wholetext=True, pathGlobFilter="*.csv")
        return csv_texts.parse_staged_records(
            repartition_for_parsing(_as_staged_files(text_df))
        )

    def stream(self) -> DataFrame:
        """Stream incoming CSV files, one per row, for ``streaming.ingest.start_compaction``."""
        folder_glob = files.join(self.location, "*")
        reader = self.spark.readStream
        return _as_staged_files(
            reader.text(folder_glob, wholetext=True, pathGlobFilter="*.csv")
        )

    def retire(self, day: date, loaded_files_df: DataFrame) -> None:
        _record_retired_files(
            loaded_files_df, files.join(self._folder(day), RETIRED_MARKER)
        )


class PackedFileStaging:
    """Temporary copies of staged files, stored as rows of a Parquet table partitioned by day.

    This avoids creating millions of small files. The copies belong to the current run's workspace,
    so retiring a day deletes them.
    """

    def __init__(self, workspace: Workspace, staged_df: DataFrame):
        self._workspace = workspace
        self._name = f"staging-{uuid.uuid4().hex}"
        schema = build_schema(
            string_schema(["file_path", "file_text"]), folder_date=DateType()
        )
        location = workspace.path(self._name)
        self._copies = PartitionedTable(
            workspace.spark, location, schema, "folder_date"
        )
        self._copies.replace(
            csv_texts.filter_day_files(staged_df).filter(csv_texts.is_csv()),
            compact=False,
        )

    def csv_days(self) -> list[date]:
        names = files.list_names(self._copies.spark, self._copies.location)
        return _parse_folder_dates(names, "folder_date=")

    def inventory(self, days: Sequence[date]) -> DataFrame:
        return (
            self._copies.partitions(days)
            .drop("file_text")
            .withColumn("version", F.lit("copy"))
        )

    def records(self, days: Sequence[date]) -> DataFrame:
        return csv_texts.parse_staged_records(
            repartition_for_parsing(self._copies.partitions(days))
        )

    def retire(self, day: date, loaded_files_df: DataFrame) -> None:
        self._workspace.discard(self._name, f"folder_date={day}")


class HourlyStaging:
    """CSV written by this library, partitioned by ``collected_date`` and ``collected_hour``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)

    def write(self, df: DataFrame) -> None:
        """Overwrite only the hourly partitions present in ``df``.

        There is no shuffle, so each partition gets a file from every task that has rows for it.
        """
        output_df = align_to_schema(df, MEASUREMENTS_SCHEMA).withColumns(
            {
                "collected_date": F.to_date("collected_at"),
                "collected_hour": F.hour("collected_at"),
            }
        )
        writer = csv_writer(output_df).partitionBy(*_HOUR_PARTITION_FIELDS)
        with unsorted_writes(df.sparkSession, _MAX_OPEN_HOURS):
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
                self.location
            )

    def write_in_turn(self, df: DataFrame) -> None:
        """Stage the collections in ``df`` oldest first, each overwriting its hourly partition.

        The first write covers the first collection of every hour, the next the second, and so on.
        """
        hour_window = Window.partitionBy(
            truncate_to_hour(F.col("collected_at"))
        ).orderBy("collected_at")
        timestamps_df = df.select("collected_at").distinct()
        with Workspace(self.spark, "turns") as workspace:
            ranked_df = workspace.store(
                timestamps_df.withColumn("turn", F.row_number().over(hour_window))
            )
            for rank in range(1, (ranked_df.agg(F.max("turn")).first()[0] or 0) + 1):
                self.write(
                    df.join(
                        ranked_df.filter(F.col("turn") == rank), "collected_at", "semi"
                    )
                )

    def read(self) -> DataFrame:
        """Read all staged rows with their date and hour. Empty strings are read as null."""
        if not self.csv_days():
            return empty_dataframe(self.spark, _HOURLY_ROWS_SCHEMA)
        return align_to_schema(
            csv_reader(self.spark).schema(_HOURLY_CSV_SCHEMA).load(self.location),
            _HOURLY_ROWS_SCHEMA,
        )

    def csv_days(self) -> list[date]:
        return _parse_folder_dates(
            files.list_names(self.spark, self.location), "collected_date="
        )

    def _folders(self, days: Sequence[date]) -> list[str]:
        return [files.join(self.location, f"collected_date={day}") for day in days]

    def inventory(self, days: Sequence[date]) -> DataFrame:
        return _list_csv_files(self.spark, self._folders(days), 3)

    def records(self, days: Sequence[date]) -> DataFrame:
        return _read_hourly_records(self.spark, self.location, self._folders(days), 3)

    def retire(self, day: date, loaded_files_df: DataFrame) -> None:
        _record_retired_files(
            loaded_files_df, files.join(*self._folders([day]), RETIRED_MARKER)
        )


class BatchStaging:
    """Staging area for the hourly job: one ``HourlyStaging`` per batch, plus a progress journal.

    A batch still marked ``BEGUN`` is incomplete, so its files are ignored. Retiring a day writes a
    text manifest of its loaded files to ``retired/<day>/``, after which those files may expire.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self.progress = ProgressJournal(
            spark, files.join(location, "progress"), final_step=LOADED
        )
        self._batches = files.join(location, "csv")

    def batch(self, name: str) -> HourlyStaging:
        """Return the staging area for one batch, partitioned by collection date and hour."""
        return HourlyStaging(self.spark, files.join(self._batches, f"batch={name}"))

    def is_whole(self, batch_name: Column) -> Column:
        """Check whether the named batch was fully staged."""
        return ~batch_name.isin(self.progress.units_at(BEGUN))

    def csv_days(self) -> list[date]:
        names = files.glob_names(
            self.spark, f"{self._batches}/batch=*/collected_date=*"
        )
        return _parse_folder_dates(names, "collected_date=")

    def _folders(self, days: Sequence[date]) -> list[str]:
        return [
            f"{self._batches}/batch=*/collected_date={{{','.join(map(str, days))}}}"
        ]

    def _of_whole_batches(self, df: DataFrame) -> DataFrame:
        return df.filter(
            self.is_whole(F.regexp_extract("file_path", "batch=([^/]+)", 1))
        )

    def inventory(self, days: Sequence[date]) -> DataFrame:
        return self._of_whole_batches(
            _list_csv_files(self.spark, self._folders(days), 4)
        )

    def records(self, days: Sequence[date]) -> DataFrame:
        records_df = _read_hourly_records(
            self.spark, self._batches, self._folders(days), 4
        )
        return self._of_whole_batches(records_df)

    def retire(self, day: date, loaded_files_df: DataFrame) -> None:
        _record_retired_files(
            loaded_files_df, files.join(self.location, "retired", str(day))
        )


def _read_hourly_records(
    spark: SparkSession, base_path: str, folders: list[str], segment_count: int
) -> DataFrame:
    df = csv_reader(spark).schema(_HOURLY_CSV_SCHEMA).load(folders, basePath=base_path)
    source_columns = {
        "folder_date": F.col("collected_date"),
        "file_path": _file_path_suffix(segment_count),
    }
    return align_to_schema(df.withColumns(source_columns), _HOURLY_RECORDS_SCHEMA)
