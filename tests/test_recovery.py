"""Test merge recovery after a crash between deleting a partition and moving in its replacement."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.types import LongType

from dustline.jobs.derived import DailySummary, ReadingStore
from dustline.schema import MEASUREMENTS_SCHEMA, build_schema
from dustline.sources.tables import PartitionedTable, align_to_schema
from tests.builders import collect_sorted


def crash_during_partition_swap(table_path: Path, merge_fn) -> None:
    original_replace = PartitionedTable.replace

    def failing_replace(self, *args, **kwargs):
        if self.location != str(table_path):
            return original_replace(self, *args, **kwargs)
        (partition_dir,) = table_path.glob("*=*")
        shutil.rmtree(partition_dir)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", failing_replace)
        merge_fn()


def make_reading_df(spark, station: str, pm25: int):
    return align_to_schema(
        spark.range(1).selectExpr(
            f"'{station}' AS stationname",
            "'north' AS sidoname",
            "'2025-04-01 09:00' AS datatime",
            f"'{pm25}' AS pm25value",
            "'2025-04-01 10:00:00' AS collected_at",
        ),
        MEASUREMENTS_SCHEMA,
    )


def test_next_upsert_recovers_partition_exactly_once(spark, tmp_path):
    schema = build_schema(id=LongType(), value=LongType(), part=LongType())
    table = PartitionedTable(spark, tmp_path, schema, "part")

    def upsert(start_id: int, value: int):
        table.upsert(
            spark.range(start_id, 3).selectExpr("id", f"{value} value", "0 part"),
            ["id"],
        )

    upsert(0, 10)
    crash_during_partition_swap(tmp_path, lambda: upsert(1, 20))
    upsert(2, 30)
    table.recover()
    assert collect_sorted(table.rows()) == [(0, 10), (1, 20), (2, 30)]


def test_retried_merge_preserves_existing_readings(spark, tmp_path):
    store = ReadingStore(spark, tmp_path)
    store.build(make_reading_df(spark, "a", 10))
    crash_during_partition_swap(
        tmp_path, lambda: store.merge(make_reading_df(spark, "b", 20))
    )
    assert store.merge(make_reading_df(spark, "b", 20)) == 0
    assert collect_sorted(store.read(), "stationname", "outcome") == [
        ("a", "kept"),
        ("b", "inserted"),
    ]


def test_retried_summary_update_counts_each_batch_once(spark, tmp_path):
    summary = DailySummary(spark, tmp_path)
    summary.fold(make_reading_df(spark, "a", 10), "first")
    crash_during_partition_swap(
        tmp_path, lambda: summary.fold(make_reading_df(spark, "b", 20), "second")
    )
    summary.fold(make_reading_df(spark, "b", 20), "second")
    assert collect_sorted(summary.read("second"), "n", "new_rows", "avg_pm25") == [
        (2, 1, 15.0)
    ]
