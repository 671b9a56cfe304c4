"""Column names and explicit schemas for the air-quality feed.

Tables store every feed field as a raw string: a sensor fault puts ``-`` into a numeric field, so
inferred types would change from hour to hour. Numbers and timestamps are parsed on read (see
``dustline.functions.parsing``).

All timestamps are in the feed's local time, stored as ``timestamp_ntz``, so the session time zone
does not affect them.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field names of a feed item, as they appear in XML tags and CSV headers.
FEED_TAGS = (
    "stationName",
    "sidoName",
    "mangName",
    "dataTime",
    "so2Value",
    "coValue",
    "o3Value",
    "no2Value",
    "pm10Value",
    "pm25Value",
    "pm10Value24",
    "pm25Value24",
    "khaiValue",
    "khaiGrade",
    "so2Grade",
    "coGrade",
    "o3Grade",
    "no2Grade",
    "pm10Grade",
    "pm25Grade",
    "pm10Grade1h",
    "pm25Grade1h",
    "so2Flag",
    "coFlag",
    "o3Flag",
    "no2Flag",
    "pm10Flag",
    "pm25Flag",
)
COLUMN_TO_TAG = {tag.lower(): tag for tag in FEED_TAGS}
FEED_COLUMNS = tuple(COLUMN_TO_TAG)
MEASUREMENT_COLUMNS = (*FEED_COLUMNS, "collected_at")
MANUAL_COLUMNS = ("stationname", "datatime", "pm10value", "pm25value", "sidoname")
VALUE_COLUMNS = tuple(name for name in FEED_COLUMNS if "value" in name)
GRADE_COLUMNS = tuple(name for name in FEED_COLUMNS if "grade" in name)

GASES = ("so2", "co", "o3", "no2")
PARTICULATES = ("pm10", "pm25")
POLLUTANTS = (*GASES, *PARTICULATES)

# Composite key: the feed has no station ID, and station names are not unique across regions.
STATION_COLUMNS = ("sidoname", "stationname")

# Seoul, the default for single-region reports.
DEFAULT_REGION = "서울"


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a new schema with the fields of ``base`` followed by ``columns``."""
    new_fields = [StructField(name, dtype) for name, dtype in columns.items()]
    return StructType([*(base or ()), *new_fields])


MEASUREMENTS_SCHEMA = build_schema(
    string_schema(FEED_COLUMNS), collected_at=TimestampNTZType()
)
MANUAL_ROWS_SCHEMA = string_schema(MANUAL_COLUMNS)
RESPONSES_SCHEMA = build_schema(
    response_id=LongType(), collected_at=TimestampNTZType(), payload=StringType()
)
STAGED_FILES_SCHEMA = build_schema(
    file_path=StringType(), landed_at=TimestampNTZType(), file_text=StringType()
)
REGION_ZONES_SCHEMA = string_schema(("sidoname", "zone_name"))
