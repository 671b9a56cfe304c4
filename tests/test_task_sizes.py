"""Test shuffle volume and per-task I/O and memory usage on synthetic data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dustline.jobs.derived import ReadingStore
from dustline.plans import loads, quality, streams
from dustline.schema import MANUAL_ROWS_SCHEMA, RESPONSES_SCHEMA
from dustline.session import default_settings
from dustline.sources import layout
from dustline.sources.staging import HourlyStaging
from dustline.sources.tables import DatedArchive, read_measurements
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    make_item,
    make_payload,
    make_row,
    collect_sorted,
)
from tests.task_log import logged_tasks

COMPLETE_DAY_ROWS = [
    make_row(hour, f"s{i}", pm25value=i) for hour in (3, 4) for i in range(500)
]
INCOMPLETE_DAY_ROWS = [make_row(hour, "last") for hour in (30, 30, 31)]
ROWS = [*COMPLETE_DAY_ROWS, *INCOMPLETE_DAY_ROWS, *COMPLETE_DAY_ROWS[:20]]


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(make_arrow_table(ROWS), tmp_path / "measurements.parquet")
    return str(tmp_path)


def test_compaction_shuffles_once_and_splits_large_partition(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 300)
    with logged_tasks(spark) as tasks:
        result_df = loads.table_maintenance(spark, data_dir)
    assert sum(task.rows_shuffled for task in tasks) < 1.1 * len(ROWS)
    assert max(task.rows_written for task in tasks if task.memory) <= 300
    assert collect_sorted(result_df) == collect_sorted(
        make_df(spark, COMPLETE_DAY_ROWS + INCOMPLETE_DAY_ROWS)
    )
    last_day_df = result_df.withColumn("file", F.input_file_name()).filter(
        "stationname = 'last'"
    )
    hours_per_file_df = last_day_df.groupBy("file").agg(
        F.count_distinct("collected_at").alias("hours")
    )
    assert collect_sorted(hours_per_file_df, "hours") == [(1,), (1,)]


def test_compaction_reduces_rows_per_task_for_wide_rows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 900)
    with logged_tasks(spark) as tasks:
        loads.table_maintenance(spark, data_dir)
    assert max(task.rows_written for task in tasks if task.memory) <= 300


def test_compaction_scan_memory_is_independent_of_split_count(
    spark, tmp_path, monkeypatch
):
    rows = [make_row(hour, f"s{i}") for hour in (-20, 3) for i in range(50)]
    rows += [
        make_row(station=None, region=None, datatime=value) for value in (None, "")
    ]
    pq.write_table(
        make_arrow_table(rows * 2 + INCOMPLETE_DAY_ROWS),
        tmp_path / "measurements.parquet",
    )
    peak_memory = []
    for rows_per_task in (300, 3):
        monkeypatch.setattr(layout, "ROWS_PER_TASK", rows_per_task)
        with logged_tasks(spark) as tasks:
            result_df = loads.table_maintenance(spark, str(tmp_path))
        assert collect_sorted(result_df) == collect_sorted(
            make_df(spark, rows + INCOMPLETE_DAY_ROWS)
        )
        peak_memory.append(
            max(task.memory for task in tasks if task.rows_shuffled >= 100)
        )
    assert peak_memory[0] == peak_memory[1]


def test_compaction_scan_memory_is_constant_when_splitting_large_partition(
    spark, data_dir, monkeypatch
):
    peak_memory = []
    for rows_per_task in (3000, 12):
        monkeypatch.setattr(layout, "ROWS_PER_TASK", rows_per_task)
        with logged_tasks(spark) as tasks:
            result_df = loads.table_maintenance(spark, data_dir)
        assert collect_sorted(result_df) == collect_sorted(
            make_df(spark, COMPLETE_DAY_ROWS + INCOMPLETE_DAY_ROWS)
        )
        peak_memory.append(
            max(task.memory for task in tasks if task.rows_shuffled >= 100)
        )
    assert peak_memory[0] == peak_memory[1]


def test_date_partition_is_never_split_across_batches(spark):
    splits_by_date = {
        at(24 * day).date(): count for day, count in enumerate([150, 50, 1, 900, 2, 3])
    }
    batches = layout.day_batches(spark, splits_by_date)
    assert [list(batch.values()) for batch in batches] == [
        [150, 50],
        [1],
        [900],
        [2, 3],
    ]
    assert layout.day_batches(spark, {}) == []


def test_config_is_restored_only_after_last_overlapping_write(spark):
    original_conf = spark.conf.getAll
    first_context = layout.unsorted_writes(spark)
    first_context.__enter__()
    write_conf = spark.conf.getAll
    with layout.unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll == write_conf != original_conf
    assert spark.conf.getAll == original_conf


def run_on_large_responses(spark, input_dir, plan):
    """Run ``plan`` on 48 responses (9.6 MB uncompressed) and assert each task reads under 10%."""
    items = [
        make_item(
            stationName=f"s{i}", sidoName="north", pm25Value="2", remark="x" * 200_000
        )
        for i in range(48)
    ]
    rows = [
        {"response_id": i, "collected_at": at(4 + i % 4), "payload": make_payload(item)}
        for i, item in enumerate(items)
    ]
    path = input_dir / "feed_responses.parquet"
    pq.write_table(make_arrow_table(rows, RESPONSES_SCHEMA), path, compression="zstd")
    with logged_tasks(spark) as tasks:
        result_df = plan(spark, str(input_dir))
    assert max(task.bytes_read for task in tasks) < 960_000
    return result_df


def test_incremental_load_reads_no_uncompressed_payloads(spark, tmp_path):
    totals_df = run_on_large_responses(spark, tmp_path, loads.hourly_increment)
    assert collect_sorted(totals_df, "run", "table_rows") == [
        (1, 24),
        (1, 24),
        (2, 36),
        (3, 48),
    ]


def test_initial_load_reads_no_uncompressed_payloads(spark, tmp_path):
    assert run_on_large_responses(spark, tmp_path, loads.hourly_ingest).count() == 48


def test_feed_to_ranking_reads_no_uncompressed_payloads(spark, tmp_path):
    ranking_df = run_on_large_responses(spark, tmp_path, loads.feed_to_ranking)
    assert collect_sorted(ranking_df) == [("north", 2.0, 48)]


def test_micro_batch_reads_no_uncompressed_payloads(spark, tmp_path):
    result_df = run_on_large_responses(spark, tmp_path, streams.stream_ingest)
    assert collect_sorted(result_df, "response_id") == [(i,) for i in range(48)]


def test_reading_store_build_shuffles_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 300)
    store = ReadingStore(spark, tmp_path)
    with logged_tasks(spark) as tasks:
        store.build(
            make_df(spark, [*ROWS, make_row(3, "s7", collected=40, pm25value=99)])
        )
    assert sum(task.rows_shuffled for task in tasks) < 1.1 * len(ROWS)
    assert store.read().count() == len(COMPLETE_DAY_ROWS) + 2
    assert collect_sorted(store.read().filter("stationname = 's7'"), "pm25") == [
        (7,),
        (99,),
    ]
    partition_dirs = sorted(tmp_path.glob("event_date=*"))
    assert [len(list(path.glob("*.parquet"))) for path in partition_dirs] == [4, 1]


def test_merge_detects_changes_in_one_scan_and_splits_changed_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 300)
    store = ReadingStore(spark, tmp_path)
    store.build(make_df(spark, COMPLETE_DAY_ROWS))
    # A changed partition takes two extra scans: one to stage a copy and one to swap it in.
    for expected_changes, expected_scans in ((1, 3), (0, 1)):
        with logged_tasks(spark) as tasks:
            assert (
                store.merge(make_df(spark, [make_row(3, "s7", collected=40)]))
                == expected_changes
            )
        assert (
            sum(task.rows_scanned for task in tasks) // len(COMPLETE_DAY_ROWS)
            == expected_scans
        )
        assert max(task.rows_written for task in tasks if task.memory) <= 300


def test_repeated_merge_does_not_rescan_input(spark, tmp_path):
    duplicate_rows = [make_row(collected=2, pm25value=2)] * 1000
    pq.write_table(
        make_arrow_table([make_row(pm25value=1)]), tmp_path / "measurements.parquet"
    )
    pq.write_table(
        make_arrow_table(duplicate_rows), tmp_path / "daily_measurements.parquet"
    )
    with logged_tasks(spark) as tasks:
        result_df = loads.reading_upsert(spark, str(tmp_path))
    # One scan sizes the date partitions, and the other deduplicates the readings.
    assert sum(task.rows_scanned for task in tasks) // len(duplicate_rows) == 2
    assert collect_sorted(result_df, "pm25", "outcome") == [(2, "updated")]


def test_calendar_counts_exact_duplicates_without_buffering_during_scan(
    spark, tmp_path
):
    flags = [None, "", " ", "|", "||", "~", "~t", "~b", "~|", "a", "A", "a|", "|a"]
    rows = [
        make_row(so2flag=so2_flag, coflag=co_flag)
        for so2_flag in flags
        for co_flag in flags
    ]
    pq.write_table(make_arrow_table(rows + rows[:5]), tmp_path / "measurements.parquet")
    with logged_tasks(spark) as tasks:
        calendar_df = quality.collection_calendar(spark, str(tmp_path))
    assert collect_sorted(calendar_df) == [(at(1), 1, len(rows) + 5, 5, "single")]
    assert {task.memory for task in tasks if task.rows_scanned > len(rows)} == {0}


def test_validation_writes_both_outputs_without_sorting(spark, tmp_path):
    rows = [make_row(station=f"s{i}", khaigrade=i % 5) for i in range(100)]
    pq.write_table(make_arrow_table(rows), tmp_path / "measurements.parquet")
    with logged_tasks(spark) as tasks:
        quarantine_df = quality.row_validation(spark, str(tmp_path))
    assert {task.memory for task in tasks if task.rows_written} == {0}
    assert collect_sorted(quarantine_df, "reasons") == [("bad_grade",)] * 20


def test_append_writes_all_partitions_without_sorting(spark, data_dir):
    snapshot = make_arrow_table([{"stationname": "M"}], MANUAL_ROWS_SCHEMA)
    pq.write_table(snapshot, f"{data_dir}/manual_rows.parquet")
    with logged_tasks(spark) as tasks:
        result_df = loads.append_manual_rows(spark, data_dir)
    assert {task.memory for task in tasks if task.rows_written} == {0}
    assert result_df.count() == len(ROWS) + 1


def test_publish_repartitions_large_day_from_single_input_split(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    archive = DatedArchive(spark, tmp_path / "archive")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(spark, no_coalesce_conf), logged_tasks(spark) as tasks:
        archive.publish(read_measurements(spark, data_dir))
    assert max(task.rows_written for task in tasks) < 0.6 * len(COMPLETE_DAY_ROWS)
    assert {task.memory for task in tasks if task.rows_written} == {0}
    assert len(list(tmp_path.glob("archive/collected_date=2025-03-31/*.parquet"))) == 1
    assert collect_sorted(archive.rows()) == collect_sorted(make_df(spark, ROWS))


def test_resumed_load_reads_no_uncompressed_payloads(spark, tmp_path):
    totals_df = run_on_large_responses(spark, tmp_path, loads.hourly_ingest_resume)
    assert collect_sorted(totals_df) == [
        (at(hour), "north", 12, 24.0) for hour in range(4, 8)
    ]


def test_staging_writes_without_shuffling_or_sorting(spark, tmp_path):
    rows = [make_row(hour, f"s{i}") for i in range(50) for hour in range(40)]
    pq.write_table(make_arrow_table(rows), tmp_path / "measurements.parquet")
    staging = HourlyStaging(spark, tmp_path / "staging")
    with logged_tasks(spark) as tasks:
        staging.write(read_measurements(spark, str(tmp_path)))
    assert {(task.rows_shuffled, task.memory) for task in tasks} == {(0, 0)}
    expected_df = make_df(spark, rows)
    assert collect_sorted(staging.read(), *expected_df.columns) == collect_sorted(
        expected_df
    )
