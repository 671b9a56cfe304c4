"""The CSV texts here are made up, and many are damaged on purpose."""

import csv
import io
import random
from datetime import date

import pytest

from dustline.operators.input_quality import detect_csv_type_drift
from dustline.plans.exchange import csv_inferred_schema
from dustline.schema import MANUAL_COLUMNS, MANUAL_ROWS_SCHEMA, MEASUREMENT_COLUMNS
from dustline.sources import csv_texts
from dustline.sources.csv_files import export_csv, read_csv
from dustline.sources.staging import HourlyStaging
from tests.builders import at, make_df, make_row, make_staged_files, collect_sorted
from tests.messy_data import write_tables

DAY = date(2025, 3, 30)


def make_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(3)
    alphabet = [*"\",\n\r \t\\#'-가😀\ufeffa", "\r\n"]
    values = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(count)]
    return [*values, "null", "NaN", "1.0", "x" * 50_000, '"' * 20_000]


def test_columns_are_mapped_by_header_per_file(spark):
    contents_by_path = {
        "2025-03-30/a.csv": "\ufeffstationName,pm10Value,collected_at\nA,1.0,2025-03-30 02:00:00\n",
        "2025-03-30/b.csv": '\r\nPM10VALUE,new,"stationName"\r\n-,x, B \r\n\r\n2\r\n3,x,C,spill',
        "2025-03-30/c.csv": "stationName,collected_at,stationName\nD,2025-03-30 02:00,E\n,,\n",
        "2025-03-30/header.csv": "stationName\n",
        "2025-03-30/empty.csv": "",
        "2025-03-30/a.csv.bak": "stationName\nignored\n",
        "2025-03-32/a.csv": "stationName\nignored\n",
    }
    records_df = csv_texts.parse_staged_records(
        make_staged_files(spark, contents_by_path)
    )
    valid_df = csv_texts.valid_records(records_df)
    assert collect_sorted(valid_df, "stationname", "pm10value", "collected_at") == [
        (None, None, None),
        (None, "2", None),
        (" B ", "-", None),
        ("A", "1.0", at(2)),
        ("D", None, None),
    ]
    overlong_df = csv_texts.overlong_records(records_df)
    assert collect_sorted(overlong_df) == [(DAY, "2025-03-30/b.csv", "3,x,C,spill")]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    values = make_edge_case_strings(900)
    records = list(zip(values, values[1:], values[2:]))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [("stationName", "sidoName", "coFlag"), *records]
    )
    parsed_df = csv_texts.parse_staged_records(
        make_staged_files(spark, {"2025-03-30/a.csv": buffer.getvalue()})
    )
    assert collect_sorted(parsed_df, "stationname", "sidoname", "coflag") == sorted(
        records
    )


def test_malformed_quote_handling_matches_python_csv_reader(spark):
    body = 'a"b,c\n"a"b,"c\nd" \n1,"never closed\n2,3'
    staged_df = make_staged_files(
        spark, {"2025-03-30/a.csv": "sidoName,coFlag\n" + body}
    )
    parsed_df = csv_texts.parse_staged_records(staged_df)
    expected = sorted(map(tuple, csv.reader(io.StringIO(body))))
    assert collect_sorted(parsed_df, "sidoname", "coflag") == expected


def test_hourly_staging_preserves_edge_case_strings(spark, tmp_path):
    values = make_edge_case_strings(900)
    input_df = make_df(
        spark, [make_row(station=v, pm25flag=v, collected=2 + 1e-7) for v in values]
    )
    staging = HourlyStaging(spark, tmp_path)
    staging.write(input_df)
    assert collect_sorted(staging.read(), *input_df.columns) == collect_sorted(input_df)
    assert list(tmp_path.glob("collected_date=2025-03-30/collected_hour=2/*.csv"))


def test_write_overwrites_only_affected_hour_partitions(spark, tmp_path):
    staging = HourlyStaging(spark, tmp_path)
    staging.write(
        make_df(
            spark,
            [make_row(station="A", collected=1), make_row(station="B", collected=2)],
        )
    )
    new_rows = [
        make_row(station="C", collected=2.2),
        *[make_row(station="D", collected=2.5, coflag="")] * 2,
    ]
    for _ in range(2):
        staging.write_in_turn(make_df(spark, new_rows))
        actual = collect_sorted(
            staging.read(), "collected_hour", "stationname", "coflag"
        )
        assert actual == [(1, "A", None), (2, "D", None), (2, "D", None)]


def test_collections_in_same_hour_are_written_chronologically(spark, tmp_path):
    staging = HourlyStaging(spark, tmp_path)
    writes = []
    staging.write = lambda df: writes.append(collect_sorted(df, "collected_at"))
    staging.write_in_turn(
        make_df(spark, [make_row(collected=hour) for hour in (2.5, 1, 2.2, 2, 3.9)])
    )
    assert writes == [[(at(1),), (at(2),), (at(3.9),)], [(at(2.2),)], [(at(2.5),)]]


def test_export_writes_bom_that_is_stripped_on_read(spark, tmp_path):
    rows = [
        {"stationname": text, "pm10value": "7"} for text in make_edge_case_strings(200)
    ] + [{}]
    input_df = make_df(spark, rows, MANUAL_ROWS_SCHEMA)
    export_csv(input_df, tmp_path / "export")
    for path in (tmp_path / "export").glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfstationName,dataTime,")
    assert collect_sorted(
        read_csv(spark, tmp_path / "export", MANUAL_ROWS_SCHEMA)
    ) == collect_sorted(input_df)
    inferred_df = read_csv(spark, tmp_path / "export")
    assert (inferred_df.columns, dict(inferred_df.dtypes)["pm10value"]) == (
        list(MANUAL_COLUMNS),
        "int",
    )


def test_read_csv_with_schema_rejects_reordered_columns(spark, tmp_path):
    reordered_csv = "stationName,dataTime,pm25Value,pm10Value,sidoName\na,b,1,2,c\n"
    (tmp_path / "a.csv").write_text(reordered_csv)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, tmp_path, MANUAL_ROWS_SCHEMA).collect()


def test_single_non_integer_value_widens_inferred_type(spark, tmp_path):
    rows = [
        make_row(pm10value=1, pm25value=1, covalue=1),
        make_row(pm10value="-", covalue="2.0"),
    ]
    data_dir = write_tables(tmp_path, {"daily_measurements": rows})
    actual = {
        name: rest for name, *rest in csv_inferred_schema(spark, data_dir).collect()
    }
    assert list(actual) == list(MEASUREMENT_COLUMNS)
    assert [
        actual[name] for name in ("pm25value", "covalue", "pm10value", "coflag")
    ] == [
        ["int", 1],
        ["double", 2],
        ["string", 2],
        ["string", 0],
    ]


def test_detects_type_drift_across_files(spark):
    contents_by_path = {
        "2025-03-30/a.csv": "x,y,x\n1,1,text\n +2 ,1.0\n1,-,1,overlong\n",
        "2025-03-30/b.csv": "y,x,X\n1,, \n-,,\n",
        "2025-03-30/c.csv": "x\n",
    }
    assert collect_sorted(
        detect_csv_type_drift(make_staged_files(spark, contents_by_path))
    ) == [
        (DAY, "X", 1, 0, 0, 0, False),
        (DAY, "x", 2, 1, 0, 0, False),
        (DAY, "y", 0, 0, 1, 1, True),
    ]
