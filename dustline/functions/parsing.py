"""Parse the feed's strings into numbers, grades and timestamps. Invalid values become null.

Every parser takes the name of a string column. Spark's casts alone are too lenient for this feed:
they accept ``12d``, ``NaN`` and hexadecimal numbers, and timestamps with seconds or no time part.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_EVENT_TIME_PATTERN = r"\A *+(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d? *+\z"
_COLLECTION_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _number_sql(text: str) -> str:
    # Fast path: nearly all readings are a few digits and need no regex. With an exponent appended,
    # a string that starts with a digit casts only if it was a plain decimal.
    use_fast_path = f"{text} >= '0' AND {text} < ':' AND octet_length({text}) <= 8"
    value = f"try_cast({text} AS DOUBLE)"
    return f"""coalesce(
        CASE WHEN {use_fast_path} THEN try_cast({text} || 'e0' AS DOUBLE) END,
        CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('inf')
            THEN {value} END)"""


def _whole_number_sql(text: str) -> str:
    value = _number_sql(text)
    return f"""CASE
        WHEN octet_length({text}) = 1 AND {text} BETWEEN '0' AND '9' THEN try_cast({text} AS INT)
        WHEN {value} % 1 = 0 THEN try_cast({value} AS INT)
        END"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL functions ``feed_number(text)`` and ``feed_whole_number(text)`` if absent."""
    for name, build_sql in (
        ("feed_number", _number_sql),
        ("feed_whole_number", _whole_number_sql),
    ):
        if not spark.catalog.functionExists(name):
            signature = f"TEMPORARY FUNCTION {name}(text STRING)"
            spark.sql(f"CREATE OR REPLACE {signature} RETURN {build_sql('text')}")


def clean_text(name: str) -> Column:
    """Trim surrounding spaces; return null for an empty result or the feed's ``-`` placeholder."""
    text = f"trim({quote_identifier(name)})"
    return F.expr(f"CASE WHEN {text} NOT IN ('', '-') THEN {text} END")


def number(name: str) -> Column:
    """Parse a finite ASCII decimal as a double, allowing a sign, exponent and surrounding spaces."""
    return F.expr(_number_sql(quote_identifier(name)))


def reading(measure: str) -> Column:
    """Parse a measure's value column and alias it to the measure name (``pm25``, ``khai``...)."""
    return number(f"{measure}value").alias(measure)


def whole_number(name: str) -> Column:
    """Parse a whole number that fits in 32 bits, treating ``2`` and ``2.0`` as equal."""
    return F.expr(_whole_number_sql(quote_identifier(name)))


def grade(name: str) -> Column:
    """Parse an air-quality grade from 1 (good) to 4 (very bad); any other number becomes null."""
    # An array lookup parses the string once, whereas a CASE would parse it twice.
    return F.expr(
        f"get(array(NULL, 1, 2, 3, 4), {_whole_number_sql(quote_identifier(name))})"
    )


def _parse_timestamp(name: str, pattern: str) -> Column:
    text = quote_identifier(name)
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def event_time(name: str = "datatime") -> Column:
    """Parse a measurement timestamp in ``YYYY-MM-DD HH:MM`` format, with optional zero-padding.

    ``24:00``, seconds and impossible dates are invalid.
    """
    return _parse_timestamp(name, _EVENT_TIME_PATTERN)


def parse_collection_time(name: str = "collected_at") -> Column:
    """Parse a collection timestamp in the format used by staged files, ``YYYY-MM-DD HH:MM:SS``."""
    return _parse_timestamp(name, _COLLECTION_TIME_PATTERN)
