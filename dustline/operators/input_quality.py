"""Pre-load data quality checks for feed responses and staged files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.functions.parsing import INTEGER_PATTERN, number
from dustline.operators.reshape import generate_integer_range
from dustline.schema import FEED_COLUMNS
from dustline.sources import csv_texts, feed
from dustline.sources.workspace import materialize

# From narrowest to widest: a column has the widest type among its fields.
_CSV_TYPES = ("empty", "integer", "decimal", "text")
_HOURLY_FILE = r"\A([^/]+)/data_\1_([01][0-9]|2[0-3])"


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its result code, item counts and ``status``."""
    parsed = feed.parse_responses(responses, feed.item_schema(["stationname"]))
    return parsed.select(*feed.AUDIT_COLUMNS)


def detect_feed_field_drift(responses: DataFrame) -> DataFrame:
    """Report whether each tag in usable items is known, and how often it is missing or blank."""
    items = feed.explode_items_as_maps(responses)
    # Append a null-key sentinel to each item to get the total item count in the same pass.
    entries = F.expr("""array_append(
            coalesce(map_entries(item), array()),
            named_struct('key', string(NULL), 'value', string(NULL)))""")
    tag_stats = materialize(
        items.select("collected_at", F.inline(entries))
        .groupBy(F.col("key").alias("tag"))
        .agg(
            F.count("*").alias("items_with"),
            F.count_if(F.coalesce("value", F.lit("")) == "").alias("items_blank"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        )
    )
    total_items = tag_stats.filter("tag IS NULL").select(F.max("items_with")).scalar()
    return tag_stats.filter(F.col("tag") != feed.XML_VALUE_TAG).select(
        "tag",
        F.lower("tag").isin(*FEED_COLUMNS).alias("known"),
        "items_with",
        (total_items - F.col("items_with")).alias("items_without"),
        "items_blank",
        "first_seen",
        "last_seen",
    )


def check_staged_days(staged: DataFrame, nightly_run_hour: int = 1) -> DataFrame:
    """Report compaction readiness for every day from the first staged folder to the last.

    A file is late if it landed after the next day's nightly run. File contents are not read.
    """
    is_csv = csv_texts.is_csv()
    hour = F.nullif(F.regexp_extract("file_path", _HOURLY_FILE, 2), F.lit("")).cast(
        "int"
    )
    hour_bit = F.when(is_csv, F.call_function("shiftleft", F.lit(1), hour))
    nightly_run_at = F.col("folder_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(1), F.lit(nightly_run_hour)
    )
    folder_stats = (
        csv_texts.filter_day_files(staged)
        .groupBy(F.unix_date("folder_date").alias("day"))
        .agg(
            F.count_if(is_csv).alias("csv_files"),
            F.count_if(~is_csv).alias("other_files"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours"),
            F.count_if(is_csv & (F.col("landed_at") > nightly_run_at)).alias(
                "late_files"
            ),
        )
    )
    calendar = (
        generate_integer_range(folder_stats, "day")
        .join(folder_stats, "day", "left")
        .fillna(0)
    )
    status = (
        F.when(F.expr("csv_files + other_files = 0"), "missing")
        .when(F.col("csv_files") == 0, "no_csv")
        .when(F.col("hours") < 24, "partial")
        .otherwise("complete")
    )
    return calendar.select(
        F.date_from_unix_date("day").alias("folder_date"),
        *folder_stats.columns[1:],
        status.alias("status"),
        (F.col("csv_files") > 0).alias("can_compact"),
    ).orderBy("folder_date")


def detect_csv_type_drift(staged: DataFrame) -> DataFrame:
    """Count files per day and column by the type that schema inference would assign.

    ``conflict`` flags columns whose inferred type differs between files from the same day.
    """
    # Append an empty record to every file so that header-only files are counted too.
    record = F.explode(F.array_append("records", "")).alias("record")
    cells = (
        csv_texts.split_files(staged)
        .select("folder_date", "file_path", "header", record)
        .withColumn("fields", csv_texts.split_fields(F.col("record")))
        .selectExpr(
            "folder_date",
            "file_path",
            "fields",
            "posexplode(if(size(fields) <= size(header), header, NULL)) AS (place, column_name)",
        )
        .withColumn("text", F.coalesce(F.trim(F.get("fields", "place")), F.lit("")))
    )
    type_rank = (
        F.when(F.col("text") == "", _CSV_TYPES.index("empty"))
        .when(F.col("text").rlike(INTEGER_PATTERN), _CSV_TYPES.index("integer"))
        .when(number("text").isNotNull(), _CSV_TYPES.index("decimal"))
        .otherwise(_CSV_TYPES.index("text"))
    )
    files_by_type = [
        F.count_if(F.col("width") == index).alias(f"{name}_files")
        for index, name in enumerate(_CSV_TYPES)
    ]
    nonempty_rank = F.when(F.col("width") > 0, F.col("width"))
    return (
        cells.groupBy("folder_date", "file_path", "column_name", "place")
        .agg(F.max(type_rank).alias("width"))
        .groupBy("folder_date", "file_path", "column_name")
        .agg(F.min_by("width", "place").alias("width"))
        .groupBy("folder_date", "column_name")
        .agg(
            *files_by_type,
            (F.min(nonempty_rank) < F.max(nonempty_rank))
            .eqNullSafe(True)
            .alias("conflict"),
        )
    )
