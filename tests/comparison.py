"""Compare a plan's result with that of its DuckDB statement."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.sources.tables import DECLARED_SCHEMAS, table_location


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table of the data folder."""
    connection = duckdb.connect()
    for name in DECLARED_SCHEMAS:
        connection.read_parquet(table_location(data_dir, name)).create_view(name)
    return connection


def _to_tuples(table: pa.Table, ordered: bool) -> list[tuple]:
    if not ordered:
        exact_first = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        table = table.sort_by([(field.name, "ascending") for field in exact_first])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_result(
    result: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Equal names, types and rows, with doubles equal to nine digits."""
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_tuples(actual, ordered), _to_tuples(expected, ordered)):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
