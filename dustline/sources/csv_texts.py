"""Read staged CSV files whose headers differ from file to file.

Spark's CSV source resolves columns by position, so it would swap reordered columns. Here each file
is one row of ``file_path`` and ``file_text``, and columns are resolved by name from its own header.
Parsing uses only built-in expressions within a single task per file, so it needs neither a shuffle
nor a separate scan for each header layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.functions.parsing import parse_collection_time
from dustline.schema import MEASUREMENT_COLUMNS
from dustline.sources.csv_files import BYTE_ORDER_MARK

_DAY_FILE_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d)/[^/]+\z"

# A quote opens a quoted value only at the start of a field.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def folder_date() -> Column:
    """Extract the date from a ``file_path`` like ``YYYY-MM-DD/name``, or null for other paths."""
    return F.regexp_extract("file_path", _DAY_FILE_PATTERN, 1).try_cast("date")


def is_csv() -> Column:
    """Check that ``file_path`` ends in ``.csv``, which excludes backups and partial uploads."""
    return F.col("file_path").endswith(".csv")


def filter_day_files(staged_df: DataFrame) -> DataFrame:
    """Keep the files directly inside a day folder and add their ``folder_date``."""
    return staged_df.withColumn("folder_date", folder_date()).filter(
        "folder_date IS NOT NULL"
    )


def _unquote_field(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into a variable-length array of fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def split_files(staged_df: DataFrame) -> DataFrame:
    """Split each CSV file in a day folder into ``header`` names and non-blank ``records``."""
    text = F.ltrim("file_text", F.lit(BYTE_ORDER_MARK))
    lines = F.filter(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0),
        lambda line: F.trim(line) != "",
    )
    csv_files_df = filter_day_files(staged_df).filter(is_csv())
    return csv_files_df.select("folder_date", "file_path", lines.alias("lines")).select(
        "folder_date",
        "file_path",
        split_fields(F.get("lines", 0)).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("records"),
    )


def parse_staged_records(staged_df: DataFrame) -> DataFrame:
    """Parse each staged record into ``folder_date``, ``file_path`` and the measurement columns.

    Header matching is case-insensitive. Unknown columns are dropped, and missing or empty fields
    are null. A record with more fields than its header cannot be mapped to columns, so its raw text
    is returned in ``overlong_record``, which is null for valid records.
    """
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in MEASUREMENT_COLUMNS
    )
    resolved_df = (
        split_files(staged_df)
        .withColumn("names", F.transform("header", lambda name: F.lower(name)))
        .withColumns(
            {"width": F.size("names"), "places": F.expr(f"array({positions_sql})")}
        )
    )
    # Exploding a bare column would add a size filter that splits every file a second time.
    record = F.explode(F.coalesce("records", F.array())).alias("record")
    records_df = resolved_df.select(
        "folder_date", "file_path", "width", "places", record
    )
    column_exprs = [
        f"nullif(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(MEASUREMENT_COLUMNS)
    ]
    overlong_expr = "CASE WHEN size(fields) > width THEN record END AS overlong_record"
    return (
        records_df.withColumn("fields", split_fields(F.col("record")))
        .selectExpr("folder_date", "file_path", *column_exprs, overlong_expr)
        .withColumn("collected_at", parse_collection_time())
    )


def valid_records(records_df: DataFrame) -> DataFrame:
    """Return the staged records that have no more fields than their header."""
    return records_df.filter("overlong_record IS NULL").drop("overlong_record")


def overlong_records(records_df: DataFrame) -> DataFrame:
    """Return the raw text and source file of records with too many fields, for quarantine."""
    overlong_df = records_df.filter("overlong_record IS NOT NULL")
    return overlong_df.select("folder_date", "file_path", "overlong_record")
