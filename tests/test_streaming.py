from pathlib import Path

import pytest
from dustline.schema import MEASUREMENTS_SCHEMA, RESPONSES_SCHEMA
from dustline.sources.tables import read_table
from dustline.sources.workspace import Workspace
from dustline.streaming import ingest, means, stations
from dustline.streaming.landing import LandingZone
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


def start_ingest(rows, output, checkpoint):
    return ingest.start_ingest(rows, output, f"{output}-unusable", checkpoint)


STREAMS = {
    "stream_ingest": ("feed_responses", start_ingest, ingest.ingested_table),
    "stream_compaction": (
        "staged_files",
        ingest.start_compaction,
        ingest.compacted_archive,
    ),
    "stream_hourly_trend": (
        "measurements",
        means.start_hourly_trend,
        means.trend_table,
    ),
    "stream_region_means": (
        "measurements",
        means.start_region_means,
        means.region_windows_table,
    ),
    "stream_dedup": (
        "measurements",
        stations.start_dedup,
        stations.first_readings_table,
    ),
    "stream_station_status": (
        "measurements",
        stations.start_station_status,
        stations.status_table,
    ),
    "stream_band_alerts": (
        "measurements",
        stations.start_band_alerts,
        stations.alerts_table,
    ),
}


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a micro-batch write."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def run_deliveries(spark, tmp_path, start_query, *batch_dfs):
    landing = LandingZone(Workspace(spark, "test"), batch_dfs[0].schema)
    for batch_df in batch_dfs:
        landing.deliver(batch_df)
        query = start_query(
            landing.stream(), tmp_path / "output", tmp_path / "checkpoint"
        )
        query.awaitTermination()
        yield query


def test_dedup_accepts_maximum_lag_then_evicts_state(spark, tmp_path):
    batches = [
        [
            make_row(0, collected=24, pm25value=1),
            make_row(48, collected=24),
            make_row(90_000, collected=24),
        ],
        [make_row(1, "B", collected=24.5)],
        [make_row(1, "B", collected=25, pm25value=9), make_row(1, "C", collected=25)],
        [make_row(500)],
        [make_row(501)],
    ]
    batch_dfs = [make_df(spark, rows) for rows in batches]
    *_, last_query = run_deliveries(spark, tmp_path, stations.start_dedup, *batch_dfs)
    output_df = stations.first_readings_table(spark, tmp_path / "output").read()
    assert collect_sorted(output_df, "event_time", "stationname", "pm25") == [
        (at(0), "A", 1),
        (at(1), "B", None),
        (at(1), "C", None),
        *((at(hour), "A", None) for hour in (48, 500, 501)),
    ]
    assert last_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_region_means_include_data_arriving_days_late(spark, tmp_path):
    readings = [(144, 10), (168, 20), (72, 30), (72.5, 40)]
    batch_dfs = [
        make_df(spark, [make_row(collected=hour, pm25value=value)])
        for hour, value in readings
    ]
    list(run_deliveries(spark, tmp_path, means.start_region_means, *batch_dfs))
    windows_df = means.region_windows_table(spark, tmp_path / "output").read()
    counts_df = windows_df.groupBy("avg_pm25", "n").count()
    assert collect_sorted(counts_df) == [(10, 1, 24), (20, 1, 24), (35, 2, 24)]


def test_alert_state_persists_across_batches_with_missing_values(spark, tmp_path):
    values = [36, "-", None, 40, 35]
    batch_dfs = [
        make_df(spark, [make_row(hour, pm25value=value)])
        for hour, value in enumerate(values)
    ]
    list(run_deliveries(spark, tmp_path, stations.start_band_alerts, *batch_dfs))
    alerts_df = stations.alerts_table(spark, tmp_path / "output").read()
    assert collect_sorted(alerts_df, "collected_at", "kind") == [
        (at(1), "raised"),
        (at(5), "cleared"),
    ]


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    landing = LandingZone(Workspace(spark, "test"), MEASUREMENTS_SCHEMA)
    paths = tmp_path / "output", tmp_path / "checkpoint"
    query = stations.start_band_alerts(
        landing.stream(), *paths, every="1 second", limit=50
    )
    try:
        for hour, value in enumerate([51, 50]):
            landing.deliver(make_df(spark, [make_row(hour, pm25value=value)]))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    alerts_df = stations.alerts_table(spark, tmp_path / "output").read()
    assert collect_sorted(alerts_df, "collected_at", "kind") == [
        (at(1), "raised"),
        (at(2), "cleared"),
    ]


def test_late_file_recompacts_only_its_date_partition(spark, tmp_path):
    on_time_files = {
        "2025-03-29/a.csv": "stationName\nA\n",
        "2025-03-30/a.csv": "stationName\nB\n",
    }
    late_files = {"2025-03-29/late.csv": "stationName\nL\n"}
    batch_dfs = make_staged_files(spark, on_time_files), make_staged_files(
        spark, late_files, landed=60
    )
    listings = [
        set((tmp_path / "output/folder_date=2025-03-30").iterdir())
        for _ in run_deliveries(spark, tmp_path, ingest.start_compaction, *batch_dfs)
    ]
    assert listings[0] == listings[1]
    archive_df = ingest.compacted_archive(spark, tmp_path / "output").read()
    assert collect_sorted(archive_df, "stationname") == [("A",), ("B",), ("L",)]
    assert (
        len(list((tmp_path / "output/folder_date=2025-03-29").glob("*.parquet"))) == 1
    )


def test_ingest_quarantines_unusable_responses_and_archives_source_files(
    spark, tmp_path
):
    def list_parquet_files(path):
        return set(
            spark.read.option("recursiveFileLookup", "true").parquet(path).inputFiles()
        )

    landing = LandingZone(Workspace(spark, "test"), RESPONSES_SCHEMA)
    spark.conf.set("spark.sql.streaming.fileSource.cleaner.numThreads", "0")
    for i, payload in enumerate(
        [
            make_payload(make_item(stationName="A")),
            make_payload(code="22"),
            make_payload(),
        ]
    ):
        landing.deliver(responses(spark, (i, payload), first_id=i))
        stream_df = landing.stream(retire=True)
        start_ingest(
            stream_df, tmp_path / "table", tmp_path / "checkpoint"
        ).awaitTermination()
    spark.conf.unset("spark.sql.streaming.fileSource.cleaner.numThreads")

    table = ingest.ingested_table(spark, tmp_path / "table")
    assert collect_tuples(table.read(), "stationname") == [("A",)]
    quarantine_df = spark.read.parquet(str(tmp_path / "table-unusable"))
    assert collect_tuples(quarantine_df, "response_id", "reason") == [
        (1, "quota_exceeded")
    ]
    assert list_parquet_files(landing.consumed)
    assert len(list_parquet_files(landing.location)) < 3
