"""Helpers for starting streaming queries and backfilling them from historical data."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dustline.operators.selection import split_by_time
from dustline.session import default_settings, is_local
from dustline.sources.workspace import Workspace
from dustline.streaming.landing import LandingZone

_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_load_id(checkpoint: str, batch_id: int) -> str:
    """Build a micro-batch load ID that is stable across replays and unique across streams."""
    return (
        f"stream-{hashlib.sha256(str(checkpoint).encode()).hexdigest()[:12]}-{batch_id}"
    )


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``write_batch``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes the
    available data and stops. ``large_state`` enables the on-disk RocksDB state store, for state that
    grows with the number of stations. Explicit session settings take precedence.
    """
    spark = stream_df.sparkSession
    # No job here relies on the watermark to emit rows, so no-data micro-batches are unnecessary.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if large_state:
        settings |= _ROCKSDB_CONFIG
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", str(checkpoint)).start()


def backfill(
    workspace: Workspace,
    history_df: DataFrame,
    time_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
    retire: bool = False,
) -> LandingZone:
    """Replay ``history_df`` through a stream in time order and return the landing zone for reuse.

    The query stops after each batch and resumes from its checkpoint for the next, like a scheduled
    job. Rows with equal timestamps always arrive in the same batch. ``retire`` archives processed
    files (see ``LandingZone.stream``).
    """
    landing_zone = LandingZone(workspace, history_df.schema)
    for batch_df in split_by_time(history_df, time_column, num_batches):
        landing_zone.deliver(batch_df)
        start_query(landing_zone.stream(retire)).awaitTermination()
    return landing_zone
