"""Generate synthetic test tables with a high rate of every kind of data quality issue."""

import csv
import io
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from dustline.schema import (
    FEED_COLUMNS,
    GASES,
    GRADE_COLUMNS,
    POLLUTANTS,
    COLUMN_TO_TAG,
    VALUE_COLUMNS,
)
from dustline.sources.tables import DECLARED_SCHEMAS
from tests.builders import make_arrow_table, make_item, make_payload

STATIONS = [
    *(
        ("서울", name)
        for name in ("가", "가 ", 'a,"b"', "back\\slash", "😀", "～", "R&D <1>", None)
    ),
    *(("north", name) for name in ("가", "#hash", "-", "")),
    ("서울 ", "가"),
    (unicodedata.normalize("NFD", "서울"), "가"),
    (None, "가"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "-",
        " - ",
        "NaN",
        "Infinity",
        "12d",
        "1_000",
        "1,024",
        "0x1p3",
        "１２",
        ".",
    ),
    *(
        "1e999",
        "1e",
        "\t7",
        "+5",
        "-1",
        "-0",
        ".5",
        "5.",
        " 23 ",
        "23.0",
        "2.3e+01",
        "1E2",
        "007",
    ),
]
EDGE_CASE_GRADES = [
    None,
    "",
    "-",
    "0",
    "9",
    "2.5",
    "2.0",
    " 3",
    "1e0",
    "3000000000",
    "x",
]
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        "-",
        "2025-03-30 24:00",
        "2025-02-30 10:00",
        "2025/03/30 01:00",
        "2025-03-30",
    ),
    *("2025-03-30 01:00:00", "2025-03-30T01:00", "2025-03-30 01:60", "2025-3-30 2:0"),
    *(" 2025-03-30 02:30 ", "2035-03-27 05:00", "1969-12-31 23:30", "1582-10-10 00:00"),
    *("0001-01-01 00:00", "9999-12-31 23:59"),
]


def _generate_collection_times(rng: random.Random) -> list[datetime]:
    start = datetime(2025, 3, 29, 6)
    times = [start - timedelta(days=6)]
    for hour in range(60):
        if hour < 24 or rng.random() < 0.85:
            times.append(start + timedelta(hours=hour, seconds=rng.choice([0, 0, 7])))
        if rng.random() < 0.1:
            times.append(start + timedelta(hours=hour, minutes=40))
    return times


def _generate_measurement(
    rng: random.Random, station_index: int, collected_at: datetime
) -> dict:
    def maybe_edge_case(
        value: object, edge_cases: list, probability: float = 0.15
    ) -> str | None:
        return rng.choice(edge_cases) if rng.random() < probability else str(value)

    region, name = STATIONS[station_index]
    fields = {"sidoname": region, "stationname": name, "collected_at": collected_at}
    if station_index and rng.random() < 0.08:
        return fields
    measured_at = collected_at.replace(minute=0, second=0) - timedelta(hours=1)
    if station_index:
        measured_at -= timedelta(
            hours=rng.choice([0] * 12 + [1, 2, 23, 24, -2, -3, -25])
        )
    spike_factor = 5 if collected_at.day == 30 and 12 <= collected_at.hour < 20 else 1
    fields |= {
        name: maybe_edge_case(rng.randint(25, 45), EDGE_CASE_NUMBERS)
        for name in VALUE_COLUMNS
    }
    fields |= {
        f"{gas}value": maybe_edge_case(rng.randint(1, 60) / 1000, EDGE_CASE_NUMBERS)
        for gas in GASES
    }
    fields |= {
        name: maybe_edge_case(rng.randint(1, 4), EDGE_CASE_GRADES)
        for name in GRADE_COLUMNS
    }
    fields |= {
        f"{p}flag": rng.choice([None] * 9 + ["점검", " 점검", "b", "-"])
        for p in POLLUTANTS
    }
    fields["pm10value"] = maybe_edge_case(
        spike_factor * rng.randint(30, 60), EDGE_CASE_NUMBERS
    )
    fields["mangname"] = maybe_edge_case("city", [None, "road", "city "], 0.1)
    fields["datatime"] = maybe_edge_case(
        f"{measured_at:%Y-%m-%d %H:%M}", EDGE_CASE_TIMES, 0.1 if station_index else 0
    )
    if not station_index:
        fields["pm25value"] = rng.choice(["36", "36.0"])
    return fields


def _generate_measurements(rng: random.Random) -> list[dict]:
    rows = [
        _generate_measurement(rng, station_index, collected_at)
        for collected_at in _generate_collection_times(rng)
        for station_index in range(len(STATIONS))
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]) if station_index else 1)
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: random.Random, rows: list[dict]) -> list[dict]:
    def sample_items(count: int) -> list[str]:
        sampled_rows = rng.sample(rows, count)
        item_fields = [
            {
                tag: r[name]
                for name, tag in COLUMN_TO_TAG.items()
                if r.get(name) is not None
            }
            for r in sampled_rows
        ]
        return [
            make_item(**fields, **rng.choice([{}, {"siteCode": "1"}]))
            for fields in item_fields
        ]

    payloads = [make_payload(*sample_items(rng.randint(1, 6))) for _ in range(30)]
    payloads += [
        None,
        " \n",
        "resting",
        "<html><body>No</body></html>",
        make_payload(),
        payloads[0],
    ]
    payloads += [
        make_payload(*sample_items(1), code=code)
        for code in ("22", "30", "99", "0", "")
    ]
    payloads += [make_payload(*sample_items(2), total=total) for total in (5, "many")]
    payloads += [
        make_payload(*sample_items(3))[:-trim_length] for trim_length in (1, 30, 200)
    ]
    times = [
        datetime(2025, 3, 29) + timedelta(minutes=m) for m in (0, 60, 100, 1560, 1600)
    ]
    return [
        {"response_id": i, "collected_at": times[i % len(times)], "payload": text}
        for i, text in enumerate(payloads)
    ]


def _generate_staged_files(rng: random.Random, rows: list[dict]) -> list[dict]:
    def generate_csv() -> str:
        columns = rng.sample(
            [*FEED_COLUMNS, "collected_at", "siteCode"], rng.randint(4, 30)
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
        writer.writerow(
            rng.choice([COLUMN_TO_TAG.get(c, c)] * 9 + [c.upper()]) for c in columns
        )
        for record in rng.sample(rows, rng.randint(0, 6)):
            fields = [record.get(name) for name in columns]
            writer.writerow(rng.choice([fields] * 6 + [fields[:3], [*fields, "spill"]]))
        return rng.choice(["", "\ufeff"]) + buffer.getvalue()

    paths = [f"2025-03-29/data_2025-03-29_{hour:02}.csv" for hour in range(25)]
    paths += [
        "2025-03-30/data_2025-03-30_02_g1.csv",
        "2025-03-30/data_2025-03-29_03.csv",
    ]
    paths += [
        "2025-03-30/a b%20.csv",
        "2025-03-30/a.CSV",
        "2025-04-01/a.csv.tmp",
        "loose.csv",
    ]
    paths += ["2025-02-30/a.csv", "2025-03-30/deeper/a.csv", "2025-3-30/a.csv"]
    contents_by_path = {
        **{path: generate_csv() for path in paths},
        "2025-04-02/empty.csv": "",
    }
    start = datetime(2025, 3, 29, 23)
    return [
        {
            "file_path": path,
            "file_text": content,
            "landed_at": start + timedelta(hours=i % 5),
        }
        for i, (path, content) in enumerate(contents_by_path.items())
    ]


def generate_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows = _generate_measurements(rng)
    redelivered_rows = [
        {**r, "collected_at": r["collected_at"] + timedelta(hours=2)}
        for r in rows[:150]
    ]
    return {
        "measurements": rows,
        "daily_measurements": [
            r for r in rows[100:] + redelivered_rows if r["collected_at"].day == 31
        ]
        + [r for r in _generate_measurements(rng) if r["collected_at"].day == 31],
        "manual_rows": [*rows[:40], *rows[:5], {}],
        "feed_responses": _generate_responses(rng, rows),
        "staged_files": _generate_staged_files(rng, rows),
        "region_zones": [
            {"sidoname": region, "zone_name": zone}
            for region, zone in (
                ("서울", "capital"),
                ("서울 ", "capital"),
                ("nowhere", "far"),
            )
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every declared table as Parquet; tables missing from `rows_by_table` are empty."""
    for name, schema in DECLARED_SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
