"""Read the feed's XML responses from a payload column or from a folder of landed files.

A response is ``response/header/resultCode`` followed by ``response/body/items/item*`` and
``response/body/totalCount``. Each item holds one station's measurements.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from dustline.functions.clock import format_time_key, wall_clock_literal
from dustline.functions.parsing import INTEGER_PATTERN
from dustline.schema import (
    FEED_COLUMNS,
    RESPONSES_SCHEMA,
    COLUMN_TO_TAG,
    build_schema,
    string_schema,
)
from dustline.sources import files
from dustline.sources.layout import unsorted_writes
from dustline.sources.tables import empty_dataframe
from dustline.sources.workspace import Workspace

# The feed's result codes.
SUCCESS = "00"
QUOTA_EXCEEDED = "22"
UNREGISTERED_KEY = "30"

AUDIT_COLUMNS = (
    "response_id",
    "collected_at",
    "result_code",
    "item_count",
    "total_count",
    "status",
)
UNUSABLE_RESPONSES_SCHEMA = build_schema(RESPONSES_SCHEMA, reason=StringType())

# Map key for text between tags in ``explode_items_as_maps``. It cannot collide with a tag name.
XML_VALUE_TAG = "#text"

_XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "true",
    "valueTag": XML_VALUE_TAG,
}

_RESPONSE_START_PATTERN = r"\A\uFEFF?(?:<\?xml[^>]*+>)?\s*+<response>"
_BOM_OR_DOCTYPE_PATTERN = r"\A\uFEFF|<!DOCTYPE[^>]*+>"
_ITEM_LEADING_TEXT_PATTERN = (
    r"(?s)(<item(?:\s[^>]*+)?>)(?:[^<]++|<!\[CDATA\[.*?]]>|<!--.*?-->)++"
)

_DAY_FOLDER_PATTERN = re.compile(r"(?:collected_date=)?(\d{4}-\d\d-\d\d)")
_LANDED_FILENAME_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)-([\d.]+)(?:_(-?\d+))?\.xml\z"
)


def item_schema(columns: Sequence[str] = FEED_COLUMNS) -> StructType:
    """Return the item schema, limited to the XML tags that map to ``columns``."""
    return string_schema(COLUMN_TO_TAG[name] for name in columns)


def _item_columns(tags: Sequence[str], prefix: str = "") -> list[str]:
    return [f"nullif({prefix}{tag}, '') AS {tag.lower()}" for tag in tags]


def _has_no_trailing_content() -> Column:
    """Check that nothing follows the root element, such as an error message or a second response.

    Spark's parser stops at the root's closing tag and ignores trailing content. A standard
    response ends at its first ``</response>``; any other payload is also validated with the JVM's
    strict parser.
    """
    prefix = F.substring_index("payload", "</response>", 1)
    trailing_bytes = (
        F.octet_length("payload") - F.octet_length(prefix) - len("</response>")
    )
    ends_at_root = (trailing_bytes == 0) | (trailing_bytes == 1) & F.col(
        "payload"
    ).endswith("\n")
    is_standard = ends_at_root & F.left("payload", F.lit(200)).rlike(
        _RESPONSE_START_PATTERN
    )
    document = F.regexp_replace("payload", _BOM_OR_DOCTYPE_PATTERN, "")
    strict_result = F.try_reflect(F.lit("scala.xml.XML"), F.lit("loadString"), document)
    return F.when(is_standard, True).otherwise(strict_result.isNotNull())


def _from_xml(payload: Column, item_type: DataType) -> Column:
    envelope = build_schema(
        header=string_schema(["resultCode"]),
        body=build_schema(
            items=build_schema(item=ArrayType(item_type)), totalCount=StringType()
        ),
        _unparsed=StringType(),
    )
    return F.from_xml(
        payload, envelope, {**_XML_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
    )


def parse_responses(
    responses: DataFrame, item_type: StructType | None = None
) -> DataFrame:
    """Parse each payload once and classify it. Malformed payloads never raise an error.

    Adds ``result_code``, ``item_count``, ``total_count``, ``status``, ``usable`` (timestamped,
    well-formed and successful) and ``items``. ``item_type`` is the schema of one item and defaults
    to all feed fields; pass a narrower ``item_schema`` to parse a subset.
    """
    is_well_formed = (
        F.expr("xml IS NOT NULL AND xml._unparsed IS NULL") & _has_no_trailing_content()
    )
    xml_df = responses.withColumn(
        "xml", _from_xml(F.col("payload"), item_type or item_schema())
    )
    parsed_df = xml_df.withColumn("xml", F.when(is_well_formed, F.col("xml")))

    items = F.col("xml.body.items.item")
    reported_total = F.col("xml.body.totalCount")
    extracted_df = parsed_df.withColumns(
        {
            "result_code": F.nullif("xml.header.resultCode", F.lit("")),
            "item_count": F.when(
                F.col("xml").isNotNull(),
                F.coalesce(F.array_size(items), F.lit(0)).cast("long"),
            ),
            "total_count": F.when(
                reported_total.rlike(INTEGER_PATTERN), reported_total.try_cast("long")
            ),
            "items": items,
        }
    )

    result_code = F.col("result_code")
    has_timestamp = F.col("collected_at").isNotNull()
    status = (
        F.when(~has_timestamp, "no_collection_time")
        .when(F.col("xml").isNull() & F.col("payload").rlike(r"\S"), "malformed")
        .when(F.col("xml").isNull(), "no_payload")
        .when(result_code == QUOTA_EXCEEDED, "quota_exceeded")
        .when(result_code == UNREGISTERED_KEY, "unregistered_key")
        .when(~result_code.eqNullSafe(SUCCESS), "failed")
        .when(F.col("item_count") < F.col("total_count"), "truncated")
        .when(F.col("item_count") == 0, "empty")
        .otherwise("ok")
    )
    is_usable = has_timestamp & result_code.eqNullSafe(SUCCESS)
    return extracted_df.withColumns({"status": status, "usable": is_usable}).drop("xml")


def materialize_parsed_responses(
    responses: DataFrame, workspace: Workspace
) -> DataFrame:
    """Materialize ``parse_responses`` for reuse. Only unusable responses keep their payload.

    The result is written to storage so that it is read back in splits of bounded size. Caching
    would hold each decompressed input split as a single block, which can reach gigabytes.
    """
    unusable_payload = F.when(~F.col("usable"), F.col("payload"))
    return workspace.store(
        parse_responses(responses).withColumn("payload", unusable_payload)
    )


def explode_usable_items(parsed_df: DataFrame) -> DataFrame:
    """Return ``response_id``, ``collected_at`` and ``item`` for each item of a usable response."""
    # A filter on `usable` would be pushed down below the parse, parsing each payload twice.
    item = F.explode(F.when(F.col("usable"), F.col("items"))).alias("item")
    return parsed_df.select("response_id", "collected_at", item)


def explode_items_as_maps(responses: DataFrame) -> DataFrame:
    """Like ``explode_usable_items``, but return each item as a map of all its tags to their text."""
    # Spark cannot read an element as a map if it begins with text.
    payload = F.regexp_replace("payload", _ITEM_LEADING_TEXT_PATTERN, "$1")
    items = _from_xml(payload, MapType(StringType(), StringType()))["body"]["items"][
        "item"
    ]
    parsed_df = parse_responses(responses, item_schema(["stationname"]))
    return explode_usable_items(parsed_df.withColumn("items", items))


def measurement_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one row per usable item, with its response ID and collection time."""
    items_df = explode_usable_items(parsed_df)
    field_exprs = _item_columns(items_df.schema["item"].dataType.names, "item.")
    return items_df.selectExpr("response_id", *field_exprs, "collected_at")


def unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that cannot be loaded, with their full payload and a ``reason``."""
    reason = F.col("status").alias("reason")
    return parsed_df.filter(~F.col("usable")).select(
        "response_id", "collected_at", "payload", reason
    )


def land_responses(responses: DataFrame, folder: str) -> int:
    """Write each payload unchanged to ``<day>/<day>_<HH-MM-SS>_<response_id>.xml``."""
    collected_at = F.col("collected_at")
    path = F.format_string(
        "%s/%s_%d.xml",
        format_time_key(collected_at, "day"),
        F.translate(collected_at.cast("string"), " :", "_-"),
        "response_id",
    )
    non_null_df = responses.filter("payload IS NOT NULL")
    files_df = non_null_df.select(
        path.alias("file_path"), F.col("payload").alias("file_text")
    )
    return files.write_texts(files_df, folder)


def land_by_hour(responses: DataFrame, location: str) -> None:
    """Append ``responses`` to a Parquet table partitioned by collection date and hour."""
    partition_cols = {
        "collected_date": F.to_date("collected_at"),
        "collected_hour": F.hour("collected_at"),
    }
    output_df = responses.select(*RESPONSES_SCHEMA.names).withColumns(partition_cols)
    with unsorted_writes(responses.sparkSession):
        output_df.write.mode("append").partitionBy(*partition_cols).parquet(
            str(location)
        )


@dataclass(frozen=True)
class Span:
    """A range of collection times from ``since`` (inclusive) to ``before`` (exclusive)."""

    since: datetime = datetime.min
    before: datetime = datetime.max

    def folders(self, spark: SparkSession, location: str) -> list[str]:
        """Return the paths to scan in ``location``, pruning date partitions outside the range."""
        names = [
            name for name in files.list_names(spark, location) if name[0] not in "._"
        ]
        start_date = str(self.since.date())
        end_date = str(self.before.date())
        folder_dates = {
            name: match[1]
            for name in names
            if (match := _DAY_FOLDER_PATTERN.fullmatch(name))
        }
        selected = [
            name
            for name in names
            if start_date <= folder_dates.get(name, start_date) <= end_date
        ]
        return (
            [files.join(location, name) for name in selected]
            if folder_dates
            else [str(location)]
        )

    def meets(
        self, start: Column, duration: timedelta = timedelta(microseconds=1)
    ) -> Column:
        """Check whether this range overlaps the given interval, by default a single instant."""
        return (start + F.lit(duration) > wall_clock_literal(self.since)) & (
            start < wall_clock_literal(self.before)
        )


def read_stored_responses(
    spark: SparkSession, location: str, span: Span | None = None
) -> DataFrame:
    """Read a Parquet table of responses, optionally filtered to ``span``.

    If the table uses the ``land_by_hour`` layout, partitions are pruned: other dates are not
    listed and other hours are not read.
    """
    folders = span.folders(spark, location) if span else [str(location)]
    if not folders:
        return empty_dataframe(spark, RESPONSES_SCHEMA)
    options = {} if folders == [str(location)] else {"basePath": str(location)}
    stored_df = spark.read.schema(RESPONSES_SCHEMA).options(**options).parquet(*folders)
    if span and "collected_hour" in stored_df.columns:
        hour_start = F.expr(
            "collected_date::timestamp_ntz + make_dt_interval(0, collected_hour)"
        )
        stored_df = stored_df.filter(span.meets(hour_start, timedelta(hours=1)))
    responses = stored_df.select(*RESPONSES_SCHEMA.names)
    return responses.filter(span.meets(F.col("collected_at"))) if span else responses


def _scan_landed(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str]
) -> DataFrame:
    """Scan ``*.xml`` under ``folder``, parsing response ID and collection time from file names."""
    scanned_df = reader.load(folder, recursiveFileLookup="true", pathGlobFilter="*.xml")
    file_name = F.col("_metadata.file_name")
    timestamp_str = F.regexp_replace(file_name, _LANDED_FILENAME_PATTERN, "$1 $2:$3:$4")
    return scanned_df.withColumns(
        {
            "response_id": F.regexp_extract(
                file_name, _LANDED_FILENAME_PATTERN, 5
            ).try_cast("long"),
            "collected_at": timestamp_str.try_cast("timestamp_ntz"),
        }
    )


def _read_landed_payloads(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str]
) -> DataFrame:
    text_reader = (
        reader.format("text")
        .schema(string_schema(["payload"]))
        .option("wholetext", True)
    )
    return _scan_landed(text_reader, folder).select(*RESPONSES_SCHEMA.names)


def read_landed_responses(
    spark: SparkSession, folder: str, span: Span | None = None
) -> DataFrame:
    """Read a folder of landed files, one response per file, as input for the ingest jobs.

    If ``span`` is given, files are filtered by name and those outside the range are not opened.
    """
    if span is None:
        return _read_landed_payloads(spark.read, str(folder))
    if folders := span.folders(spark, folder):
        return _read_landed_payloads(spark.read, folders).filter(
            span.meets(F.col("collected_at"))
        )
    return empty_dataframe(spark, RESPONSES_SCHEMA)


def stream_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream responses from a landing folder as new files arrive."""
    return _read_landed_payloads(spark.readStream, str(folder))


def scan_landed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read every complete item in a folder of landed files, regardless of result code.

    Files are parsed item by item, so a truncated file still yields the items before the cutoff.
    """
    schema = item_schema()
    reader = spark.read.format("xml").options(
        rowTag="item", mode="DROPMALFORMED", **_XML_OPTIONS
    )
    items_df = _scan_landed(reader.schema(schema), str(folder))
    return items_df.selectExpr(
        "response_id", *_item_columns(schema.names), "collected_at"
    )
