import re
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dustline.functions.clock import feed_now
from dustline.jobs import chain, manual, reports
from dustline.jobs.daily import ARCHIVED, DailyCompaction
from dustline.jobs.derived import DailySummary, ReadingStore
from dustline.jobs.hourly import HourlyIngest
from dustline.jobs.maintenance import compact_table
from dustline.jobs.validation import validate_rows
from dustline.plans import loads
from dustline.sources import feed
from dustline.sources.progress import ProgressJournal
from dustline.sources.staging import BatchStaging, DayFolders, PackedFileStaging
from dustline.sources.tables import AppendTable, DatedArchive, append_to_catalog
from dustline.sources.workspace import Workspace, released_afterwards
from tests.builders import (
    at,
    make_df,
    make_item,
    make_payload,
    responses,
    make_row,
    make_staged_files,
    collect_tuples,
    collect_sorted,
)
from tests.comparison import connect_duckdb

FIRST = date(2025, 3, 30)
SECOND = date(2025, 3, 31)
DAY_FILES = {
    "2025-03-30/a.csv": "stationName,collected_at\nA,2025-03-30 02:00:00\nB,2025-03-31 00:00:00\n",
    "2025-03-31/a.csv": "stationName,collected_at\nC,2025-03-31 00:00:00\nD\nE,too,long\n",
    "2025-04-01/a.csv.tmp": "stationName\nF\n",
}


class SimulatedCrash(Exception):
    pass


def crash_before_recording(monkeypatch, failing_step: str) -> None:
    """Simulate a crash after a step completes but before it is recorded in the journal."""
    original_record = ProgressJournal.record

    def record_or_crash(self, units, step):
        if step == failing_step:
            raise SimulatedCrash
        original_record(self, units, step)

    monkeypatch.setattr(ProgressJournal, "record", record_or_crash)


def make_station_payload(*stations: str, pm25: str = "1") -> str:
    return make_payload(
        *(make_item(stationName=s, sidoName="north", pm25Value=pm25) for s in stations)
    )


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def names(table) -> str:
    return "".join(name for (name,) in collect_sorted(table.read(), "stationname"))


@pytest.fixture
def daily_job(spark, tmp_path):
    for name, text in DAY_FILES.items():
        (tmp_path / "staging" / name).parent.mkdir(parents=True)
        (tmp_path / "staging" / name).write_text(text)
    locations = [tmp_path / name for name in ("archive", "table", "state")]
    return lambda: DailyCompaction(
        spark, DayFolders(spark, tmp_path / "staging"), *locations
    )


@pytest.mark.parametrize("step", ["staged", "loaded"])
def test_hourly_job_recovers_from_crash(spark, tmp_path, monkeypatch, step):
    responses_df = responses(
        spark,
        (2, make_station_payload("A", "A")),
        (2.5, make_station_payload("B")),
        (3, "broken"),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_recording(patch, step)
        HourlyIngest(spark, tmp_path / "staging", tmp_path / "table").run(responses_df)

    job = HourlyIngest(spark, tmp_path / "staging", tmp_path / "table")
    job.run(responses_df)
    actual = collect_sorted(job.table.read(), "stationname", "collected_at")
    assert actual == [("A", at(2)), ("A", at(2)), ("B", at(2.5))]
    assert collect_tuples(job.set_aside()) == [(3, at(3), "broken", "malformed")]
    assert job.stage(responses_df) is None


@pytest.mark.parametrize("merge_copies, expected", [(False, "AAAB"), (True, "AB")])
def test_hourly_job_ingests_late_arriving_responses(
    spark, tmp_path, merge_copies, expected
):
    job = HourlyIngest(spark, tmp_path / "staging", tmp_path / "table", merge_copies)
    initial_responses = [(2, make_station_payload("A"))] * 2
    job.run(responses(spark, *initial_responses))
    job.run(
        responses(
            spark,
            *initial_responses,
            (2, make_station_payload("A")),
            (2, make_station_payload("B")),
        )
    )
    assert names(job.table) == expected


@pytest.mark.parametrize(
    "land, read",
    [
        (feed.land_by_hour, feed.read_stored_responses),
        (feed.land_responses, feed.read_landed_responses),
    ],
)
def test_time_range_run_does_not_read_older_files(spark, tmp_path, land, read):
    landing_path = str(tmp_path / "landing")
    raw_responses = [
        (-30, make_station_payload("A")),
        (1.9, make_station_payload("B")),
        (2, make_station_payload("C")),
        (3, make_station_payload("D")),
    ]
    land(responses(spark, *raw_responses), landing_path)
    job = HourlyIngest(spark, tmp_path / "staging", tmp_path / "table")
    job.run(read(spark, landing_path, feed.Span(before=at(2))))

    single_hour_df = read(spark, landing_path, feed.Span(at(2), at(3)))
    for file in (tmp_path / "landing").rglob("*.*"):
        # Spark has already listed these files, so reading a deleted one would fail.
        if not re.search("hour=2/|_02-00", str(file)):
            file.unlink()
    for file in (tmp_path / "staging").rglob("*.csv"):
        file.write_text("damaged on purpose")
    job.run(single_hour_df)
    job.run(read(spark, landing_path, feed.Span(at(100), at(101))))
    assert names(job.table) == "ABC"


def test_journal_and_query_plan_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dustline.sources.progress.ENTRIES_PER_VOLUME", 6)
    staging = BatchStaging(spark, tmp_path)
    staging.progress.record(["cut-short"], "begun")
    staging.progress.record(["unloaded"], "staged")
    predicate = str(staging.is_whole(F.col("batch")))
    for batch_id in range(20):
        for step in ("begun", "staged", "loaded"):
            staging.progress.record([batch_id], step)
    assert len(staging.progress.last_steps()) <= 5
    assert staging.progress.units_at("staged") == ["unloaded"]
    assert (
        str(staging.is_whole(F.col("batch"))) == predicate and "cut-short" in predicate
    )


@pytest.mark.parametrize("step", ["archived", "loaded", "retired"])
def test_daily_job_recovers_from_crash(daily_job, tmp_path, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_recording(patch, step)
        daily_job().run()
    assert bool(list(tmp_path.rglob("_RETIRED"))) == (step == "retired")

    job = daily_job()
    assert job.run() == 4
    assert collect_sorted(job.day_totals()) == [
        (FIRST, 2, 2, None),
        (SECOND, 2, 2, None),
    ]
    assert collect_tuples(job.set_aside()) == [
        ("2025-03-31/a.csv", "E,too,long", SECOND)
    ]
    assert len(list(tmp_path.rglob("_RETIRED"))) == 2
    assert all((tmp_path / "staging" / name).exists() for name in DAY_FILES)


@pytest.mark.parametrize("day", [date(2025, 4, 1), date(2025, 4, 2)])
def test_daily_job_raises_for_day_without_csv(daily_job, tmp_path, day):
    with pytest.raises(FileNotFoundError, match=str(day)):
        daily_job().run([FIRST, day])
    assert not data_files(tmp_path)


def retired_files(staging_dir: Path) -> set[str]:
    manifests = staging_dir.glob("*/_RETIRED/*.txt")
    return {
        name for manifest in manifests for name in manifest.read_text().splitlines()
    }


def test_late_arriving_file_is_retired_only_after_next_run_loads_it(
    daily_job, tmp_path
):
    job = daily_job()
    staging_dir = tmp_path / "staging"
    job.run()
    (staging_dir / "2025-03-30/late 한+.csv").write_text("stationName\nL\n")
    assert retired_files(staging_dir) == {"2025-03-30/a.csv", "2025-03-31/a.csv"}
    (staging_dir / "2025-03-30/a.csv").unlink()
    other_partition_files = data_files(tmp_path / "archive/folder_date=2025-03-31")

    assert job.run() == 5
    assert names(job.table) == names(job.archive) == "ABCDL"
    assert "2025-03-30/late 한+.csv" in retired_files(staging_dir)
    written_files = data_files(tmp_path)
    assert job.run() == 5
    assert other_partition_files < written_files == data_files(tmp_path)


def test_corrected_record_is_loaded_and_removed_from_quarantine(daily_job, tmp_path):
    job = daily_job()
    job.run()
    corrected_csv = DAY_FILES["2025-03-31/a.csv"].replace("E,too,long", "E")
    (tmp_path / "staging/2025-03-31/a.csv").write_text(corrected_csv)
    for reopened_days in ([], [SECOND]):
        job.reopen(reopened_days)
        job.run()
        assert names(job.table) == names(job.archive) == "ABCDE"
        assert job.set_aside().isEmpty()


@pytest.mark.parametrize("remaining", ["", "B,2025-03-31 00:00:00\n"])
def test_daily_job_rejects_only_day_that_would_leave_stale_rows(
    daily_job, tmp_path, remaining
):
    job = daily_job()
    job.run()
    (tmp_path / "staging/2025-03-30/a.csv").write_text(
        "stationName,collected_at\n" + remaining
    )
    (tmp_path / "staging/2025-04-01/a.csv").write_text("stationName\nF\n")
    job.reopen([FIRST])
    with pytest.raises(ValueError, match="do not replace"):
        job.run()
    assert names(job.table) == names(job.archive) == "ABCDF"
    assert sorted(job.progress.units_at("retired")) == [str(SECOND), "2025-04-01"]


def test_workspace_copies_are_deleted_only_after_load(spark):
    workspace = Workspace(spark, "test")
    staging = PackedFileStaging(workspace, make_staged_files(spark, DAY_FILES))
    job = DailyCompaction(
        spark, staging, *map(workspace.path, ("archive", "table", "state"))
    )
    job.advance([FIRST, SECOND], until=ARCHIVED)
    assert (job.table.total(), staging.csv_days()) == (0, [FIRST, SECOND])
    assert (job.run([FIRST]), staging.csv_days()) == (2, [SECOND])
    assert (job.run(), staging.csv_days()) == (4, [])


def test_daily_job_backfills_completed_days_from_hourly_staging(
    spark, tmp_path, monkeypatch
):
    current_hour = (feed_now() + timedelta(minutes=5) - at(0)) / timedelta(hours=1)
    raw_responses = [
        (1, make_station_payload("A")),
        (1.5, make_station_payload("B")),
        (30, make_station_payload("C")),
        (current_hour, make_station_payload("T")),
    ]
    hourly = HourlyIngest(spark, tmp_path / "staging", tmp_path / "hourly")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_recording(patch, "staged")
        hourly.run(responses(spark, *raw_responses))
    hourly.run(responses(spark, *raw_responses[:1]))
    hourly.run(responses(spark, *raw_responses))

    locations = [tmp_path / name for name in ("archive", "daily", "state")]
    daily = DailyCompaction(spark, hourly.staging, *locations)
    daily.run()
    assert (names(hourly.table), names(daily.table)) == ("ABCT", "ABC")
    hourly.run(responses(spark, (3, make_station_payload("L")), first_id=9))
    daily.run()
    assert names(daily.table) == "ABCL"


def test_manual_ingest_reports_quality_metrics_and_appends(spark, tmp_path):
    truncated_payload = make_payload(make_item(stationName="C"), total=9)
    responses_df = responses(
        spark,
        (1, make_station_payload("A", "B")),
        (1, truncated_payload),
        (2, make_payload(code="22")),
        (3, None),
    )
    first_result = manual.run_manual_ingest(
        responses_df, tmp_path / "first", tmp_path / "table"
    )
    assert first_result == manual.ManualIngestResult(
        responses=4, unusable=2, truncated=1, items=3, table_rows=3
    )
    assert (
        manual.run_manual_ingest(
            responses_df, tmp_path / "second", tmp_path / "table"
        ).table_rows
        == 6
    )


def test_append_snapshot_uses_feed_time_and_preserves_existing_files(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    table.append(make_df(spark, [make_row()]))
    existing_files = data_files(tmp_path)
    snapshot_df = spark.sql("SELECT '9' AS pm25Value, 'M' AS stationName")
    assert manual.append_snapshot(snapshot_df, tmp_path) == 2
    appended_row = table.read().filter("stationname = 'M'").first()
    assert (appended_row.pm25value, appended_row.sidoname) == ("9", None)
    assert abs(feed_now() - appended_row.collected_at) < timedelta(minutes=5)
    assert existing_files < data_files(tmp_path)


def test_ranking_pipeline_runs_incrementally(spark, tmp_path):
    first_batch_df = responses(
        spark,
        (1, make_station_payload("A", pm25="99")),
        (1.5, make_station_payload("A", pm25="10")),
        (1.7, "x"),
    )
    assert collect_tuples(chain.run_ranking_pipeline(first_batch_df, tmp_path)) == [
        ("north", 10.0, 1)
    ]
    second_batch_df = responses(
        spark, (2, make_station_payload("A", pm25="20")), (3, None), first_id=4
    )
    for _ in range(2):
        assert collect_tuples(
            chain.run_ranking_pipeline(second_batch_df, tmp_path)
        ) == [("north", 15.0, 2)]
    quarantine_df = spark.read.parquet(str(tmp_path / "unusable"))
    assert collect_sorted(quarantine_df, "response_id", "reason") == [
        (3, "malformed"),
        (5, "no_payload"),
    ]


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    store = ReadingStore(spark, tmp_path)
    store.build(make_df(spark, [make_row(hour, pm25value=1) for hour in (-5, 1, 2)]))
    unchanged_files = data_files(tmp_path / "event_date=2025-03-29")
    updates_df = make_df(
        spark,
        [make_row(-5, pm25value=9), make_row(2, collected=7), make_row(3, pm25value=3)],
    )
    assert store.merge(updates_df) == 2
    assert collect_sorted(store.read(), "event_time", "pm25", "outcome") == [
        (at(-5), 1, "kept"),
        (at(1), 1, "kept"),
        (at(2), None, "updated"),
        (at(3), 3, "inserted"),
    ]
    merged_files = data_files(tmp_path)
    assert store.merge(updates_df) == 0
    assert unchanged_files < merged_files == data_files(tmp_path)


def test_prepared_batch_merges_against_current_table_state(spark, tmp_path):
    store = ReadingStore(spark, tmp_path)
    with store.prepared(make_df(spark, [make_row(collected=2, pm25value=2)])) as batch:
        assert [store.merge(batch), store.merge(batch)] == [1, 0]
        store.build(make_df(spark, [make_row(pm25value=1)]))
        assert store.merge(batch) == 1
    assert not batch.readings.is_cached
    assert collect_sorted(store.read(), "pm25", "outcome") == [(2, "updated")]


def test_merge_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    def make_row_without_collected_at(station: str, value: int) -> dict:
        return make_row(station=station, pm25value=value) | {"collected_at": None}

    store = ReadingStore(spark, tmp_path)
    # The malformed timestamp is synthetic test data.
    invalid_key_rows = [
        make_row(station=None),
        make_row(region=None),
        make_row(datatime=None),
        make_row(datatime="noon"),
    ]
    assert store.merge(make_df(spark, invalid_key_rows)) == 0
    initial_rows = [
        make_row_without_collected_at("A", 1),
        make_row_without_collected_at("B", 1),
        make_row(station="C", pm25value=1),
    ]
    assert store.merge(make_df(spark, initial_rows * 2)) == 3
    assert store.merge(make_df(spark, [])) == 0
    incoming_rows = [
        make_row(pm25value=2),
        make_row_without_collected_at("C", 2),
        make_row(station=""),
        make_row(station="", pm25value=2),
    ]
    assert store.merge(make_df(spark, (incoming_rows + invalid_key_rows) * 2)) == 2
    assert collect_sorted(store.read(), "stationname", "pm25", "outcome") == [
        ("", 2, "inserted"),
        ("A", 2, "inserted"),
        ("B", 1, "inserted"),
        ("C", 1, "inserted"),
    ]


def test_summary_update_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    summary = DailySummary(spark, tmp_path)
    initial_rows = [
        make_row(-5, pm25value=5),
        make_row(1, pm25value=10),
        make_row(1, region=None, pm10value=4),
    ]
    summary.fold(make_df(spark, initial_rows), "old")
    unchanged_files = data_files(tmp_path / "event_date=2025-03-29")
    late_df = make_df(
        spark,
        [
            make_row(2, collected=30, pm25value=30),
            make_row(29),
            make_row(29, datatime="bad"),
        ],
    )
    for _ in range(2):
        summary.fold(late_df, "late")
        assert collect_sorted(summary.read("late")) == [
            (date(2025, 3, 29), "north", 1, 0, None, 5, 5),
            (FIRST, None, 1, 0, 4, None, None),
            (FIRST, "north", 2, 1, None, 20, 30),
            (SECOND, "north", 1, 1, None, None, None),
        ]
    assert unchanged_files < data_files(tmp_path)


def test_validation_routes_every_row_to_accepted_or_quarantine(spark, tmp_path):
    valid_rows = [
        make_row(pm25value="-", datatime=None),
        make_row(2, collected=1, khaigrade="2.0", o3value=0),
    ]
    invalid_rows = [
        make_row(station=" - ", datatime="2025-03-30 24:00", khaigrade=9),
        make_row(2.5, collected=1, so2value="-0.001"),
    ]
    result = validate_rows(make_df(spark, valid_rows + invalid_rows), tmp_path / "out")
    assert collect_sorted(result.accepted) == collect_sorted(make_df(spark, valid_rows))
    assert collect_sorted(result.quarantine.drop("reasons")) == collect_sorted(
        make_df(spark, invalid_rows)
    )
    reasons = collect_sorted(result.quarantine, "reasons")
    assert reasons == [("future_time,bad_value",), ("no_station,bad_time,bad_grade",)]


def test_validation_distinguishes_missing_from_malformed_and_keeps_duplicates(
    spark, tmp_path
):
    # The malformed values are synthetic test data.
    expected = {
        **dict.fromkeys([None, "", " - ", "1", " 4e0", "2.0"], ""),
        **dict.fromkeys(["0", "-0", "5", "2.5", "3000000000"], "bad_grade"),
        **dict.fromkeys(
            ["-1", "-2147483648", "NaN", "1e999", "2d"], "bad_value,bad_grade"
        ),
    }
    rows = [make_row(pm25value=text, khaigrade=text) for text in expected] * 2
    result = validate_rows(make_df(spark, rows), tmp_path / "out")
    combined_df = result.quarantine.unionByName(
        result.accepted.withColumn("reasons", F.lit(""))
    )
    actual = collect_tuples(combined_df, "khaigrade", "reasons")
    assert len(actual) == len(rows) and set(actual) == set(expected.items())


@pytest.mark.parametrize("table", ["no_such_table", "/no/such/folder"])
def test_reports_fail_fast_on_missing_table(spark, tmp_path, table):
    with pytest.raises(LookupError):
        reports.save_chart_data(spark, table, tmp_path)
    assert not list(tmp_path.iterdir())


def test_reports_do_not_overwrite_existing_output(spark, tmp_path):
    reports.register_temp_views(make_df(spark, [make_row(pm25value=" 7 ")]), "few_rows")
    assert spark.sql("SELECT pm25value + 1 FROM few_rows_typed").first()[0] == 8
    saved_reports = reports.save_standard_reports(
        spark, "few_rows", tmp_path, region="north"
    )
    assert collect_tuples(saved_reports["region_trend"], "avg_pm25") == [(7,)]
    with pytest.raises(AnalysisException, match="already exists"):
        reports.save_standard_reports(spark, "few_rows", tmp_path)


def test_chart_lookback_is_relative_to_current_time_by_default(spark, tmp_path):
    fresh_row = {
        **make_row(region="fresh", pm25value=3),
        "collected_at": feed_now() - timedelta(hours=23),
    }
    stale_row = {
        **make_row(region="stale", pm25value=3),
        "collected_at": feed_now() - timedelta(hours=25),
    }
    reports.register_temp_views(make_df(spark, [fresh_row, stale_row]), "recent_rows")
    assert collect_tuples(
        reports.save_chart_data(spark, "recent_rows", tmp_path)["bar"]
    ) == [("fresh", "pm25", 3)]


def test_sql_script_binds_region_as_parameter(spark, tmp_path):
    region = "it's; -- odd"
    make_df(
        spark, [make_row(region=region, o3value=" 2 "), make_row(o3value=9)]
    ).createTempView("ozone_rows")
    script = """-- report: ozone
        SELECT sum(feed_number(o3value)) AS total FROM IDENTIFIER(:table) WHERE sidoname = :region;
        """
    saved_reports = reports.run_sql_script(
        spark, script, "ozone_rows", tmp_path, region
    )
    assert {
        name: collect_tuples(report_df) for name, report_df in saved_reports.items()
    } == {"ozone": [(2,)]}
    with pytest.raises(ValueError, match="-- report:"):
        reports.run_sql_script(spark, "SELECT 1", "ozone_rows", tmp_path)


def test_append_to_catalog_resolves_columns_by_name_and_returns_total_rows(
    spark, tmp_path
):
    snapshot_df = spark.sql(
        "SELECT timestamp_ntz '2025-03-30 05:00' collected_at, 'M' stationName"
    )
    assert (
        append_to_catalog(
            make_df(spark, [make_row(pm25value=1)] * 2), "appended", str(tmp_path)
        )
        == 2
    )
    assert append_to_catalog(snapshot_df, "appended") == 3
    actual = collect_sorted(
        spark.table("appended"), "stationname", "pm25value", "collected_at"
    )
    assert actual == [("A", "1", at(1)), ("A", "1", at(1)), ("M", None, at(5))]


def append_by_day(spark, location: Path, *rows: dict) -> None:
    df = make_df(spark, list(rows)).withColumn(
        "collected_date", F.to_date("collected_at")
    )
    df.write.mode("append").partitionBy("collected_date").parquet(str(location))


def test_compaction_rewrites_only_closed_partitions_that_changed(spark, tmp_path):
    distinct_rows = [make_row(pm25value=text) for text in ("23", "23.0", "", None)]
    for _ in range(2):
        append_by_day(spark, tmp_path, make_row(-5), *distinct_rows, make_row(30))
    open_partition_files = data_files(tmp_path / f"collected_date={SECOND}")
    assert compact_table(spark, tmp_path, SECOND) == [date(2025, 3, 29), FIRST]
    assert len(
        data_files(tmp_path) - open_partition_files
    ) == 2 and open_partition_files < data_files(tmp_path)
    assert compact_table(spark, tmp_path, SECOND) == []
    append_by_day(spark, tmp_path, make_row(), make_row(2))
    assert compact_table(spark, tmp_path, SECOND) == [FIRST]
    expected_df = make_df(
        spark, [make_row(-5), *distinct_rows, make_row(2), make_row(30), make_row(30)]
    )
    assert collect_sorted(DatedArchive(spark, tmp_path).rows()) == collect_sorted(
        expected_df
    )


def test_compaction_handles_empty_partition(spark, tmp_path):
    make_df(spark, []).write.parquet(str(tmp_path / f"collected_date={FIRST}"))
    assert compact_table(spark, tmp_path, SECOND) == [FIRST]
    assert compact_table(spark, tmp_path, SECOND) == []
    assert DatedArchive(spark, tmp_path).rows().isEmpty()


def test_compaction_restores_partition_lost_during_swap(spark, tmp_path, monkeypatch):
    append_by_day(spark, tmp_path, make_row(), make_row(), make_row(station="B"))
    with monkeypatch.context() as patch, pytest.raises(
        SimulatedCrash
    ), released_afterwards():
        crash_before_recording(patch, "applied")
        compact_table(spark, tmp_path, SECOND)
    shutil.rmtree(tmp_path / f"collected_date={FIRST}")
    assert compact_table(spark, tmp_path, SECOND) == [FIRST]
    assert names(DatedArchive(spark, tmp_path)) == "AB"


def test_compaction_rejects_table_partitioned_by_load(spark, tmp_path):
    AppendTable(spark, tmp_path).append(make_df(spark, [make_row(), make_row()]))
    with pytest.raises(ValueError, match="partitioned further"):
        compact_table(spark, tmp_path, SECOND)
