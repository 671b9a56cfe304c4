"""Station history: network membership, completeness and outages.

Rows are first aggregated to one per station and collection, so the size of each station's window
partition is bounded by the number of collections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dustline.functions.parsing import clean_text, number
from dustline.operators.reshape import unpivot_measures
from dustline.operators.selection import STATION_KEY, with_station_key
from dustline.schema import POLLUTANTS, STATION_COLUMNS
from dustline.sources.workspace import materialize


def index_collections(measurements: DataFrame) -> DataFrame:
    """Materialize the distinct ``collected_at`` values with a 1-based chronological ``position``.

    Rows are numbered within each day. Only the offsets, one row per day, need a global sort.
    """
    timestamps = measurements.select("collected_at").distinct()
    with_date = timestamps.withColumn("day", F.to_date("collected_at"))
    prior_count = F.sum("count").over(Window.orderBy("day")) - F.col("count")
    offsets = (
        with_date.groupBy("day").count().select("day", prior_count.alias("earlier"))
    )
    position_in_day = F.row_number().over(
        Window.partitionBy("day").orderBy("collected_at")
    )
    position = (F.col("earlier") + position_in_day).alias("position")
    return materialize(with_date.join(offsets, "day").select("collected_at", position))


def station_network_history(measurements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's monitoring network membership.

    Missing collections do not close a version. If a collection lists multiple networks for a
    station, the first by name is used.
    """
    memberships = (
        with_station_key(measurements)
        .filter("mangname IS NOT NULL")
        .groupBy(*STATION_KEY, "collected_at")
        .agg(F.min("mangname").alias("mangname"))
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("collected_at")
    unbounded_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = memberships.withColumns(
        {
            "network_before": F.lag("mangname").over(station_window),
            "seen_before": F.lag("collected_at").over(station_window),
            "seen_last": F.max("collected_at").over(unbounded_window),
        }
    ).filter("network_before IS DISTINCT FROM mangname")
    return changes.select(
        *STATION_COLUMNS,
        F.row_number().over(station_window).alias("version"),
        "mangname",
        F.col("collected_at").alias("valid_from"),
        F.lead("collected_at").over(station_window).alias("valid_to"),
        F.coalesce(F.lead("seen_before").over(station_window), "seen_last").alias(
            "last_seen"
        ),
    )


def _most_frequent_flags(measurements: DataFrame) -> DataFrame:
    """Return the flag in the most collections per station and pollutant, breaking ties by value."""
    flagged = measurements.filter(
        " OR ".join(f"{name}flag IS NOT NULL" for name in POLLUTANTS)
    ).select(
        *STATION_COLUMNS,
        "collected_at",
        *(clean_text(f"{name}flag").alias(name) for name in POLLUTANTS),
    )
    return (
        flagged.unpivot(
            [*STATION_COLUMNS, "collected_at"], list(POLLUTANTS), "pollutant", "flag"
        )
        .filter("flag IS NOT NULL")
        .groupBy(*STATION_COLUMNS, "pollutant", "flag")
        .agg(F.count_distinct("collected_at").alias("collections"))
        .groupBy(*STATION_COLUMNS, "pollutant")
        .agg(
            F.min_by("flag", F.struct(-F.col("collections"), "flag")).alias("top_flag")
        )
    )


def station_completeness(measurements: DataFrame) -> DataFrame:
    """Compute each sensor's rate of numeric readings and its most frequent status flag.

    ``expected`` counts the table's collections from the station's first to its last, inclusive.
    """
    keyed_rows = with_station_key(measurements)
    status_aggs, count_aggs = [], []
    for name in POLLUTANTS:
        status_aggs.append(
            F.max(number(f"{name}value").isNotNull()).alias(f"{name}_delivered")
        )
        status_aggs.append(
            F.max(clean_text(f"{name}flag").isNotNull()).alias(f"{name}_flagged")
        )
        counts_sql = f"count_if({name}_delivered) AS delivered, count_if({name}_flagged) AS flagged"
        count_aggs.append(F.expr(f"struct({counts_sql})").alias(name))
    station_stats = (
        keyed_rows.groupBy(*STATION_COLUMNS, "collected_at")
        .agg(*status_aggs)
        .join(index_collections(measurements), "collected_at")
        .groupBy(*STATION_COLUMNS)
        .agg((F.max("position") - F.min("position") + 1).alias("expected"), *count_aggs)
    )
    sensor_stats = unpivot_measures(
        station_stats, [*STATION_COLUMNS, "expected"], POLLUTANTS
    )
    return sensor_stats.join(
        _most_frequent_flags(keyed_rows), [*STATION_COLUMNS, "pollutant"], "left"
    ).selectExpr(
        *STATION_COLUMNS,
        "pollutant",
        "expected",
        "delivered",
        "delivered / expected AS completeness",
        "flagged",
        "top_flag",
    )


def station_outages(measurements: DataFrame) -> DataFrame:
    """Find consecutive collections in which a known station was missing or had no numeric reading.

    Outages are derived from the gaps between a station's successful collections, which avoids a
    cross join of stations and collections.
    """
    collections = index_collections(measurements)
    has_reading = F.coalesce(
        *(number(f"{name}value") for name in POLLUTANTS)
    ).isNotNull()
    station_status = (
        with_station_key(measurements)
        .groupBy(*STATION_KEY, "collected_at")
        .agg(F.max(has_reading).alias("up"))
        .join(collections, "collected_at")
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("position")
    # An outage can start after a successful collection or at the station's first collection.
    boundaries = station_status.withColumn(
        "first", F.row_number().over(station_window) == 1
    ).filter("up OR first")
    candidate_outages = boundaries.select(
        *STATION_COLUMNS,
        F.expr("position + int(up)").alias("start"),
        F.lead("position").over(station_window).alias("recovery"),
        F.lead("collected_at").over(station_window).alias("recovered_at"),
    )
    end_position = F.coalesce(
        F.col("recovery") - 1, collections.select(F.max("position")).scalar()
    )
    return (
        candidate_outages.withColumn("end", end_position)
        .filter(F.col("start") <= F.col("end"))
        .join(collections.toDF("down_from", "start"), "start")
        .join(collections.toDF("down_to", "end"), "end")
        .withColumn("collections", F.col("end") - F.col("start") + 1)
        .select(*STATION_COLUMNS, "down_from", "down_to", "collections", "recovered_at")
    )
