import math
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from dustline.functions import clock, labels, parsing, stats
from dustline.schema import build_schema, string_schema
from tests.builders import make_df, collect_tuples

TIMESTAMP_PAIR_SCHEMA = build_schema(a=TimestampNTZType(), b=TimestampNTZType())


def apply_parser(spark, parser, inputs):
    df = make_df(spark, [{"text": text} for text in inputs], string_schema(["text"]))
    return dict(collect_tuples(df.select("text", parser("text"))))


def test_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "12": 12,
        " 1.50 ": 1.5,
        "-1": -1,
        "+.5": 0.5,
        "5.": 5,
        "1e3": 1000,
        "9" * 20: 1e20,
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "12d",
        "1f",
        "1_000",
        "1,024",
        "0x10p0",
        "NaN",
        "inf",
        "１２",
    ]
    invalid += ["1e999", "9" * 400, "1e", "\t1", "1\n", "1 2"]
    assert apply_parser(
        spark, parsing.number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_number_matches_python_on_random_strings(spark):
    def reference_parse(text):
        match = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if match and math.isfinite(float(text)) else None

    rng = random.Random(1)
    alphabet = "0123459.eE+- dfxp"
    inputs = {"".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(20000)}
    assert apply_parser(spark, parsing.number, inputs) == {
        text: reference_parse(text) for text in inputs
    }


def test_parses_integers_and_grades(spark):
    inputs = ["1", "2.0", " 3", "4e0", "9", "-7", "2.5", "3000000000", "-", None]
    expected = [1, 2, 3, 4, 9, -7, None, None, None, None]
    assert apply_parser(spark, parsing.whole_number, inputs) == dict(
        zip(inputs, expected)
    )
    assert apply_parser(spark, parsing.grade, inputs) == dict(
        zip(inputs, expected[:4] + [None] * 6)
    )


def test_clean_text_trims_spaces_only(spark):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        " - ": None,
        "  ": None,
        "--": "--",
        None: None,
    }
    assert apply_parser(spark, parsing.clean_text, expected) == expected


def test_event_time_accepts_only_valid_feed_timestamps(spark):
    valid = {
        "2025-03-30 02:30": datetime(2025, 3, 30, 2, 30),
        " 2024-2-29 7:5 ": datetime(2024, 2, 29, 7, 5),
    }
    invalid = [
        "2025-03-30 24:00",
        "2025-02-30 01:00",
        "2025-03-30 01:00:00",
        "2025-03-30",
    ]
    invalid += [
        "2025/03/30 01:00",
        "2025-03-30T01:00",
        "25-03-30 01:00",
        "0000-01-01 00:00",
        None,
    ]
    assert apply_parser(
        spark, parsing.event_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "time",
    [
        datetime(2025, 3, 30, 2, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 30),
        datetime(9999, 1, 1),
    ],
)
def test_clock_ignores_session_timezone(spark, time):
    ts_col = F.col("a")
    result_df = make_df(spark, [{"a": time}], TIMESTAMP_PAIR_SCHEMA).select(
        clock.truncate_to_hour(ts_col),
        clock.as_wall_clock(clock.as_instant(ts_col)),
        clock.format_time_key(ts_col, "hour"),
    )
    hour = time.replace(minute=0, second=0, microsecond=0)
    assert tuple(result_df.toArrow().to_pylist()[0].values()) == (
        hour,
        time,
        f"{time:%Y-%m-%d_%H}",
    )


def test_hours_between_rounds_down(spark):
    start = datetime(2025, 3, 30, 1, 30)
    rows = [
        {"a": start, "b": start + timedelta(minutes=m)}
        for m in (61, 60, 59, 0, -1, -60, -61)
    ]
    hours_df = make_df(spark, rows, TIMESTAMP_PAIR_SCHEMA).select(
        clock.hours_between(F.col("a"), F.col("b")).alias("h")
    )
    assert [h for (h,) in collect_tuples(hours_df)] == [1, 1, 0, 0, -1, -1, -2]


def test_feed_clock_is_nine_hours_ahead_of_utc(spark):
    utc_offset = clock.feed_now() - datetime.now(UTC).replace(tzinfo=None)
    assert abs(utc_offset - timedelta(hours=9)) < timedelta(seconds=5)
    literal = clock.wall_clock_literal(datetime(2025, 1, 1, 20, tzinfo=UTC))
    assert spark.range(1).select(literal).first()[0] == datetime(2025, 1, 2, 5)


@pytest.mark.parametrize(
    "measure, scale", [("pm25", 0), ("pm25", 3), ("so2", 3), ("khai", 0)]
)
def test_reported_mean_matches_decimal_arithmetic(spark, measure, scale):
    rng = random.Random(scale)
    groups = {
        str(key): [Decimal(rng.randint(-99, 300)).scaleb(-scale) for _ in range(size)]
        for key, size in enumerate([2, 4, 8, 20, 40, 200] * 60)
    }
    rows = [
        {"key": key, "text": str(value)}
        for key, values in groups.items()
        for value in values
    ]
    df = make_df(spark, rows, string_schema(["key", "text"])).repartition(7)
    grouped = df.withColumn(measure, parsing.number("text")).groupBy("key")
    rounding_step = Decimal(1).scaleb(-stats.DECIMAL_PLACES[measure])
    assert dict(collect_tuples(grouped.agg(stats.reported_mean(measure)))) == {
        key: float((sum(values) / len(values)).quantize(rounding_step, ROUND_HALF_UP))
        for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "values, mean",
    [
        ([16.025], 16.03),
        ([-16.025], -16.03),
        ([16.024999999999], 16.02),
        ([1e300, 3e300], 2e300),
        ([1e15], 1e15),
        ([1e25, -1e25], 0),
        ([None], None),
    ],
)
def test_reported_mean_handles_rounding_ties_and_extreme_values(spark, values, mean):
    df = spark.range(1).select(
        F.explode(F.lit(values).cast("array<double>")).alias("pm25")
    )
    assert df.agg(stats.reported_mean("pm25")).first()[0] == mean


def test_grade_and_band_labels(spark):
    df = spark.range(1).select(
        F.explode(F.lit([None, 1, 4, 9, 14.99, 15, 35, 35.01])).alias("v")
    )
    actual = df.select(
        labels.grade_label(F.col("v")), labels.band_label(F.col("v"))
    ).collect()
    assert [grade for grade, _ in actual[:4]] == [
        "미측정",
        "좋음",
        "매우나쁨",
        "미측정",
    ]
    assert [band for _, band in actual] == [
        None,
        *["below"] * 4,
        "within",
        "within",
        "above",
    ]
