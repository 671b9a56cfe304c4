"""Test data builders. All stations, readings and feed responses are synthetic."""

from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dustline.schema import MEASUREMENTS_SCHEMA, RESPONSES_SCHEMA, STAGED_FILES_SCHEMA

START = datetime(2025, 3, 30)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_row(
    hour: float = 0, station="A", region="north", collected=None, **fields
) -> dict:
    """Build a measurement taken at ``hour`` and, by default, collected one hour later."""
    return {
        "stationname": station,
        "sidoname": region,
        "datatime": f"{at(hour):%Y-%m-%d %H:%M}",
        "collected_at": at(hour + 1 if collected is None else collected),
        **{
            name: None if value is None else str(value)
            for name, value in fields.items()
        },
    }


def make_arrow_table(rows: list[dict], schema=MEASUREMENTS_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows: list[dict], schema=MEASUREMENTS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or ["*"])).collect()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_tuples(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def make_item(**children: str) -> str:
    inner_xml = "".join(
        f"<{tag}>{escape(text)}</{tag}>" for tag, text in children.items()
    )
    return f"<item>{inner_xml}</item>"


def make_payload(*items: str, code: str = "00", total: object = None) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        f"<response><header><resultCode>{code}</resultCode></header>"
        f"<body><items>{''.join(items)}</items>"
        f"<totalCount>{len(items) if total is None else total}</totalCount></body></response>"
    )


def responses(
    spark, *entries: tuple[float, str | None], first_id: int = 1
) -> DataFrame:
    """Build a DataFrame with one response per (collection hour, payload) pair."""
    rows = [
        {"response_id": response_id, "collected_at": at(hour), "payload": payload}
        for response_id, (hour, payload) in enumerate(entries, first_id)
    ]
    return make_df(spark, rows, RESPONSES_SCHEMA)


def make_staged_files(
    spark, text_by_path: dict[str, str], landed: float = 0
) -> DataFrame:
    rows = [
        {"file_path": p, "landed_at": at(landed), "file_text": t}
        for p, t in text_by_path.items()
    ]
    return make_df(spark, rows, STAGED_FILES_SCHEMA)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)
