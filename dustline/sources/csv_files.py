"""Read and write CSV files that share the same header, such as this library's own exports.

Use ``dustline.sources.csv_texts`` for files with differing headers.
"""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from dustline.schema import COLUMN_TO_TAG, string_schema
from dustline.sources.tables import align_to_schema

BYTE_ORDER_MARK = "\ufeff"

# Quoted fields may contain line breaks, so the files are not splittable on read.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame, byte_order_mark: bool = False) -> DataFrameWriter:
    """Return a UTF-8 CSV writer that uses the feed's original field names in the header."""
    header = [COLUMN_TO_TAG.get(name, name) for name in df.columns]
    if byte_order_mark:
        header[0] = BYTE_ORDER_MARK + header[0]
    string_df = align_to_schema(df, string_schema(df.columns)).toDF(*header)
    return string_df.write.format("csv").options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_OPTIONS
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for files written by ``csv_writer``.

    Spark resolves CSV columns by position, so the reader is set to fail on a header mismatch.
    """
    return spark.read.format("csv").options(
        multiLine="true", enforceSchema="false", **_CSV_OPTIONS
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new folder, with the BOM that spreadsheets need to detect UTF-8."""
    csv_writer(df, byte_order_mark=True).save(str(path))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read exported CSV, treating empty fields as null. Infer types if ``schema`` is omitted."""
    if schema is None:
        inferred_df = csv_reader(spark).option("inferSchema", "true").load(str(path))
        return inferred_df.toDF(*(name.lower() for name in inferred_df.columns))
    read_schema = string_schema(COLUMN_TO_TAG.get(name, name) for name in schema.names)
    return align_to_schema(
        csv_reader(spark).schema(read_schema).load(str(path)), schema
    )
