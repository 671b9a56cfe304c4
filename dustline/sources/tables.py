"""Utilities for reading, appending to, overwriting and upserting Parquet tables."""

import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from dustline.functions.parsing import quote_identifier
from dustline.schema import (
    MANUAL_ROWS_SCHEMA,
    MEASUREMENTS_SCHEMA,
    REGION_ZONES_SCHEMA,
    RESPONSES_SCHEMA,
    STAGED_FILES_SCHEMA,
    build_schema,
)
from dustline.session import cached, repartition_for_parsing
from dustline.sources import files
from dustline.sources.layout import assign_day_buckets, unsorted_writes
from dustline.sources.progress import ProgressJournal
from dustline.sources.workspace import Workspace

DECLARED_SCHEMAS = {
    "measurements": MEASUREMENTS_SCHEMA,
    "daily_measurements": MEASUREMENTS_SCHEMA,
    "manual_rows": MANUAL_ROWS_SCHEMA,
    "feed_responses": RESPONSES_SCHEMA,
    "staged_files": STAGED_FILES_SCHEMA,
    "region_zones": REGION_ZONES_SCHEMA,
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark readers ignore directories whose names start with an underscore.
_REWRITES_DIR = "_rewrites"
_COPIED, _APPLIED = "copied", "applied"


def table_location(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` using its declared schema."""
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly measurements table from ``data_dir``."""
    return read_table(spark, data_dir, "measurements")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed responses and repartition them across all cores for parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, "feed_responses"))


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table by catalog name, or by Parquet path if ``table`` contains a slash.

    Raises ``LookupError`` immediately if the table does not exist.
    """
    table = str(table)
    if "/" in table and files.exists(spark, table):
        return spark.read.parquet(table)
    if "/" not in table and spark.catalog.tableExists(table):
        return spark.table(table)
    raise LookupError(f"there is no table {table}")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching names case-insensitively and null-filling missing columns."""
    existing_columns = {name.lower() for name in df.columns}
    select_exprs = []
    for field in schema:
        value = (
            quote_identifier(field.name)
            if field.name.lower() in existing_columns
            else "NULL"
        )
        select_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        )
    return df.selectExpr(*select_exprs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    return align_to_schema(spark.range(0).select(), schema).limit(0)


def append_to_catalog(df: DataFrame, name: str, location: str | None = None) -> int:
    """Append to a catalog table, creating it at ``location`` if needed, and return its row count."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        align_to_schema(df, spark.table(name).schema).write.insertInto(name)
    else:
        options = {"path": location} if location else {}
        df.write.saveAsTable(name, format="parquet", **options)
    return spark.table(name).count()


class PartitionedTable:
    """A Parquet table updated through dynamic partition overwrite.

    Spark replaces the partitions at job commit, so task retries leave no partial output and
    writes are idempotent. Concurrent writes to the same partition are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, *keys: str
    ):
        self.spark = spark
        self.location = str(location)
        self.schema = schema
        self.keys = keys

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not files.exists(self.spark, self.location):
            return empty_dataframe(self.spark, self.schema)
        return align_to_schema(
            self.spark.read.schema(self.schema).parquet(self.location), self.schema
        )

    def rows(self) -> DataFrame:
        """Read the table without its partition columns."""
        return self.read().drop(*self.keys)

    def partitions(self, values: Collection) -> DataFrame:
        """Read the top-level partitions matching ``values`` without listing files in the others."""
        target_dirs = {
            f"{self.keys[0]}={_NULL_PARTITION if v is None else v}" for v in values
        }
        names = files.list_names(self.spark, self.location)
        paths = [
            files.join(self.location, name)
            for name in names
            if unquote(name) in target_dirs
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return align_to_schema(reader.parquet(*paths), self.schema)

    def rows_per_partition(self, df: DataFrame) -> dict:
        """Count the rows of ``df`` by top-level partition value."""
        return dict(df.groupBy(self.keys[0]).count().collect())

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing top-level partitions whose values appear in ``df``."""
        return self.partitions(self.rows_per_partition(df))

    def check_replaces(self, df: DataFrame, partition_filter: Column) -> None:
        """Raise ``ValueError`` unless ``df`` would overwrite every partition matching the filter.

        ``partition_filter`` is a predicate on the partition columns.
        """
        if not files.exists(self.spark, self.location):
            return
        existing_keys = self._keys_in(self.read().filter(partition_filter))
        if existing_keys and (stale_keys := existing_keys - self._keys_in(df)):
            raise ValueError(
                f"the new rows do not replace {stale_keys} in {self.location}; "
                "restore the missing input or remove those partitions"
            )

    def replace(self, df: DataFrame, compact: bool = True) -> None:
        """Overwrite only the partitions present in ``df``.

        With ``compact``, rows are rebalanced first: a small partition becomes one file, and a large
        one is split across as many tasks as needed.
        """
        df = align_to_schema(df, self.schema)
        output_df = df.hint("rebalance", *self.keys) if compact else df
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        with unsorted_writes(df.sparkSession):
            writer.partitionBy(*self.keys).parquet(self.location)

    def rewrite(self, df: DataFrame, compact: bool = True) -> None:
        """Like ``replace``, but safe when ``df`` is derived from the partitions it overwrites.

        A failure during the overwrite could destroy the source data, so ``df`` is first staged in
        the table's ``_rewrites`` directory. Call ``recover`` before reading the source partitions.
        """
        workspace = Workspace(
            self.spark, "copy", below=files.join(self.location, _REWRITES_DIR)
        )
        self._copy(workspace.name).replace(df, compact)
        self._rewrites().record([workspace.name], _COPIED)
        self._swap_in(workspace.name)
        workspace.discard()

    def recover(self) -> None:
        """Complete any interrupted ``rewrite`` from its staged copy."""
        for name in self._rewrites().units_at(_COPIED):
            self._swap_in(name)

    def _swap_in(self, name: str) -> None:
        self.replace(self._copy(name).read(), compact=False)
        self._rewrites().record([name], _APPLIED)

    def _copy(self, name: str) -> "PartitionedTable":
        location = files.join(self.location, _REWRITES_DIR, name)
        return PartitionedTable(self.spark, location, self.schema, *self.keys)

    def _rewrites(self) -> ProgressJournal:
        location = files.join(self.location, _REWRITES_DIR, "journal")
        return ProgressJournal(self.spark, location, final_step=_APPLIED)

    def _keys_in(self, df: DataFrame) -> set[Row]:
        return set(df.select(*self.keys).distinct().collect())

    def upsert(self, df: DataFrame, merge_keys: Sequence[str]) -> int:
        """Upsert ``df`` on ``merge_keys`` and return the number of incoming rows.

        Only the partitions that receive rows are rewritten.
        """
        self.recover()
        with cached(align_to_schema(df, self.schema)) as incoming_df:
            counts = self.rows_per_partition(incoming_df)
            if counts:
                existing_df = self.partitions(counts)
                keys_df = incoming_df.select(*merge_keys).distinct()
                join_condition = [
                    existing_df[name].eqNullSafe(keys_df[name]) for name in merge_keys
                ]
                self.rewrite(
                    existing_df.join(keys_df, join_condition, "left_anti").unionByName(
                        incoming_df
                    )
                )
        return sum(counts.values())


class DatedArchive(PartitionedTable):
    """Raw measurements, compacted into one partition per day."""

    def __init__(self, spark: SparkSession, location: str):
        schema = build_schema(MEASUREMENTS_SCHEMA, collected_date=DateType())
        super().__init__(spark, location, schema, "collected_date")

    def publish(self, df: DataFrame) -> None:
        """Overwrite the partitions for the collection dates present in ``df``."""
        dated_df = align_to_schema(
            df.withColumn("collected_date", F.to_date("collected_at")), self.schema
        )
        # Rebalancing by date alone cannot split a single scan task's output for that date.
        bucketed_df, _ = assign_day_buckets(
            dated_df, "collected_date", MEASUREMENTS_SCHEMA.names
        )
        self.replace(bucketed_df.hint("rebalance", "piece"), compact=False)


class AppendTable(PartitionedTable):
    """An incrementally loaded table, created on the first append.

    Each load has its own ``load_id`` partition, nested under ``collected_date`` if the schema has
    ``collected_at``. Rerunning a load with the same ID overwrites that partition, so a job can
    restart after any failure without duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType = MEASUREMENTS_SCHEMA,
    ):
        partition_columns = (
            {"collected_date": DateType()} if "collected_at" in schema.names else {}
        )
        partition_columns["load_id"] = StringType()
        super().__init__(
            spark,
            location,
            build_schema(schema, **partition_columns),
            *partition_columns,
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` as one load, matching columns by name. ``load_id`` defaults to a new ID."""
        self.append_loads(
            df.withColumn("load_id", F.lit(load_id or f"load-{uuid.uuid4().hex}"))
        )

    def append_loads(self, df: DataFrame) -> None:
        """Append multiple loads in one job, identified by the ``load_id`` column of ``df``."""
        if "collected_date" in self.keys:
            df = df.withColumn("collected_date", F.to_date("collected_at"))
        self.replace(df, compact=False)

    def total(self) -> int:
        """Return the table's row count."""
        return self.read().count()
