import pytest

from dustline.cli import main
from dustline.sources.tables import table_location
from tests.builders import make_item, make_payload, collect_sorted


def run(*args, **options):
    flags = [
        token for name, value in options.items() for token in (f"--{name}", str(value))
    ]
    main(
        [
            *args,
            *(
                token.replace("_", "-") if token.startswith("--") else token
                for token in flags
            ),
        ]
    )


def test_xml_to_reports_end_to_end(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    table_path = tmp_path / "table"
    landing_dir.mkdir()
    (landing_dir / "no-time-in-its-name.xml").write_text(
        make_payload(make_item(pm25Value="500"))
    )
    for hour, value in ((1, "10"), (2, "20")):
        fields = {
            "sidoName": "north",
            "dataTime": f"2025-03-30 {hour}:00",
            "pm25Value": value,
        }
        (landing_dir / f"2025-03-30_0{hour}-00-05.xml").write_text(
            make_payload(make_item(**fields))
        )
        run(
            "hourly",
            responses=landing_dir,
            format="xml",
            staging=tmp_path / "staging",
            table=table_path,
        )

    run(
        "sql",
        "SELECT sum(pm25value) AS total FROM measurements_typed",
        table=table_path,
    )
    assert "30.0" in capsys.readouterr().out

    run("report", table=table_path, output=tmp_path / "reports", region="north")
    trend_df = spark.read.parquet(str(tmp_path / "reports/region_trend"))
    assert collect_sorted(trend_df, "avg_pm25") == [(10,), (20,)]

    run(
        "charts", table=table_path, output=tmp_path / "charts", as_of="2025-03-31 01:30"
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "charts/bar"))) == [
        ("north", "pm25", 20)
    ]

    run("validate", table=table_path, output=tmp_path / "checked")
    validated_df = spark.read.parquet(str(tmp_path / "checked"))
    assert collect_sorted(validated_df, "reasons") == [("no_station",)] * 2

    output_path = tmp_path / "trend"
    run(
        "stream",
        "hourly-trend",
        landing=table_path,
        output=output_path,
        checkpoint=tmp_path / "checkpoint",
    )
    assert collect_sorted(spark.read.parquet(str(output_path)), "avg_pm25") == [
        (10,),
        (20,),
    ]


def test_daily_loads_only_requested_days(spark, tmp_path):
    for day in ("2025-03-30", "2025-03-31"):
        (tmp_path / "staging" / day).mkdir(parents=True)
        (tmp_path / "staging" / day / "a.csv").write_text(f"stationName\n{day}\n")
    paths = {name: tmp_path / name for name in ("staging", "archive", "table", "state")}
    run("daily", days="2025-03-31", **paths)
    loaded_df = spark.read.parquet(str(tmp_path / "table"))
    assert collect_sorted(loaded_df, "stationname") == [("2025-03-31",)]
    with pytest.raises(FileNotFoundError):
        run("daily", days="2025-04-01", **paths)


def test_feed_commands_and_named_queries(spark, messy_dir, tmp_path, capsys):
    responses_path = table_location(messy_dir, "feed_responses")
    run(
        "manual",
        responses=responses_path,
        export=tmp_path / "export",
        table=tmp_path / "table",
    )
    run("query", "xml_field_extract", data=messy_dir, output=tmp_path / "result")
    loaded_df, extracted_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("table", "result")
    )
    assert collect_sorted(loaded_df, "stationname") == collect_sorted(
        extracted_df, "stationname"
    )

    run("chain", responses=responses_path, root=tmp_path / "chain")
    assert "avg_pm25" in capsys.readouterr().out


def test_streaming_commands_load_xml_and_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    staging_dir = tmp_path / "staging"
    table_path = tmp_path / "table"
    archive_path = tmp_path / "archive"
    for day, station in (("2025-03-30", "A"), ("2025-03-31", "B"), ("2025-03-30", "C")):
        for day_dir in (landing_dir / day, staging_dir / day):
            day_dir.mkdir(parents=True, exist_ok=True)
        payload = make_payload(make_item(stationName=station))
        (landing_dir / day / f"{day}_02-00-00_{ord(station)}.xml").write_text(payload)
        (staging_dir / day / f"{station}.csv").write_text(f"stationName\n{station}\n")
        (staging_dir / day / f"{station}.csv.tmp").write_text(
            "stationName\nunfinished\n"
        )

        ingest_options = {
            "set_aside": tmp_path / "unusable",
            "checkpoint": tmp_path / "first",
        }
        run(
            "stream-ingest",
            responses=landing_dir,
            format="xml",
            table=table_path,
            **ingest_options,
        )
        run(
            "stream-compaction",
            staging=staging_dir,
            archive=archive_path,
            checkpoint=tmp_path / "second",
        )

    for path, day in ((table_path, "collected_date"), (archive_path, "folder_date")):
        stored_df = spark.read.parquet(str(path)).selectExpr(
            "stationname", f"day({day})"
        )
        assert collect_sorted(stored_df) == [("A", 30), ("B", 31), ("C", 30)]


def test_manual_snapshot_propagates_to_derived_tables(spark, tmp_path):
    snapshot_path = tmp_path / "snapshot.csv"
    table_path = tmp_path / "table"
    header = "stationName,dataTime,pm10Value,pm25Value,sidoName"
    snapshot_path.write_text(f"{header}\nA,2025-03-30 01:00,-,12,north\n", "utf-8-sig")
    run("append", csv=snapshot_path, table=table_path, collected_at="2025-03-30 02:10")
    run("merge-readings", table=table_path, readings=tmp_path / "readings")
    run("summarise", table=table_path, summary=tmp_path / "summary", batch="by hand")

    readings_df, summary_df = (
        spark.read.parquet(str(tmp_path / n)) for n in ("readings", "summary")
    )
    assert collect_sorted(readings_df, "stationname", "pm10", "pm25") == [
        ("A", None, 12)
    ]
    assert collect_sorted(summary_df, "sidoname", "n", "max_pm25") == [("north", 1, 12)]
