"""Approximate nearest-neighbour search over stations' daily PM2.5 profiles within each region.

An all-pairs comparison would take quadratic time. Instead, stations are sorted along several
Z-order curves over random projections of their profiles and compared with their neighbours in each
ordering. Similar profiles are close together in most orderings. The work per station is
independent of region size, and large regions are split across many tasks.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.operators.cleaning import with_readings
from dustline.operators.selection import with_station_key
from dustline.schema import STATION_COLUMNS
from dustline.sources.workspace import Workspace, materialize

_HOURS = range(24)
_NUM_AXES = 12
# The Z-order grid has a resolution of 1/64 μg/m³ and a range far larger than any reading.
_CELLS_PER_UNIT = 64
_GRID_BITS = 20
_STATIONS_PER_RANGE = 4096


def build_daily_profiles(measurements: DataFrame) -> DataFrame:
    """Build a ``profile`` of mean PM2.5 by hour of day for each station covering all 24 hours."""
    key_columns = [*STATION_COLUMNS, F.hour("collected_at").alias("hour")]
    means_sql = ", ".join(f"avg(if(hour = {hour}, pm25, NULL))" for hour in _HOURS)
    return (
        with_readings(with_station_key(measurements), key_columns, ["pm25"])
        .groupBy(*STATION_COLUMNS)
        .agg(F.expr(f"array({means_sql})").alias("profile"))
        .filter(F.size(F.array_compact("profile")) == len(_HOURS))
    )


def _distance_sql(a: str, b: str) -> str:
    return (
        f"sqrt({' + '.join(f'pow({a}[{hour}] - {b}[{hour}], 2)' for hour in _HOURS)})"
    )


def _z_order_key(axes: Column) -> Column:
    """Interleave the bits of a profile's grid coordinates on ``axes``, most significant first."""

    def project_to_cell(axis: Column) -> Column:
        terms = F.zip_with(
            "profile", axis["direction"], lambda value, weight: value * weight
        )
        return F.floor(F.aggregate(terms, axis["shift"], lambda acc, term: acc + term))

    def interleave_bits(cells: Column) -> Column:
        def pack_bits_at(bit: Column) -> Column:
            return F.aggregate(
                cells, F.lit(0), lambda acc, cell: 2 * acc + F.getbit(cell, bit)
            )

        return F.transform(F.sequence(F.lit(_GRID_BITS - 1), F.lit(0)), pack_bits_at)

    # Wrap the cells in a single-element array so they are evaluated once, not once per bit.
    return F.transform(F.array(F.transform(axes, project_to_cell)), interleave_bits)[0]


def _rank_by_z_order(
    stations: DataFrame, num_curves: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Return a row per station and ``curve``, with a ``position`` by region, curve and Z-order."""
    rng = np.random.default_rng(seed)

    def sample_axis() -> dict:
        direction = rng.normal(0, _CELLS_PER_UNIT, len(_HOURS))
        return {"direction": direction.tolist(), "shift": rng.uniform(0, 2**_GRID_BITS)}

    curves_json = F.lit(
        json.dumps(
            [[sample_axis() for _ in range(_NUM_AXES)] for _ in range(num_curves)]
        )
    )
    curves = F.from_json(
        curves_json, "array<array<struct<direction array<double>, shift double>>>"
    )
    exploded = stations.select("*", F.posexplode(curves).alias("curve", "axes"))
    keyed = workspace.store(
        exploded.withColumn("place", _z_order_key(exploded.axes)).drop("axes")
    )
    ordered = keyed.orderBy(
        "sidoname", "curve", "place", "profile", "stationname"
    ).drop("place")
    id_columns = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    indexed = workspace.store(ordered.withColumns(id_columns))
    # An unpartitioned window is safe here: its input has only one row per Spark partition.
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("task"))
    offsets = indexed.groupBy("task").agg(
        (cumulative_count - F.max("number")).alias("shift")
    )
    return indexed.join(workspace.store(offsets), "task").withColumn(
        "position", F.col("number") + F.col("shift")
    )


def similar_stations(
    measurements: DataFrame,
    num_curves: int = 12,
    window_radius: int = 24,
    seed: int = 7,
) -> DataFrame:
    """Return each station's ``peer_name`` and the exact Euclidean ``distance`` between profiles.

    In each of ``num_curves`` orderings, a station is compared with up to ``window_radius``
    neighbours on either side. With the defaults, well over 90% of stations get a peer within 1.25
    times the true nearest-neighbour distance.
    """
    range_id = F.floor(F.col("position") / _STATIONS_PER_RANGE)
    window = Window.partitionBy("sidoname", "curve", range_id).orderBy("position")
    neighbours = F.collect_list(F.struct("position", "profile"))
    # Identify peers by position until the final join, since numeric aggregation needs no sort.
    nearest_position = F.min_by("other.position", "distance").alias("position")
    with Workspace(measurements.sparkSession, "peers") as workspace:
        ranked = _rank_by_z_order(
            workspace.store(build_daily_profiles(measurements)),
            num_curves,
            seed,
            workspace,
        )
        return materialize(
            ranked.withColumn(
                "others",
                neighbours.over(window.rowsBetween(-window_radius, window_radius)),
            )
            .withColumn("other", F.explode("others"))
            .filter("other.position != position")
            .withColumn("distance", F.expr(_distance_sql("profile", "other.profile")))
            .groupBy(*STATION_COLUMNS)
            .agg(nearest_position, F.min("distance").alias("distance"))
            .join(ranked.selectExpr("position", "stationname AS peer_name"), "position")
            .select(*STATION_COLUMNS, "peer_name", "distance")
        )
