"""Partition rows across tasks and files so that task size stays bounded as a table grows."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import accumulate
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.session import set_defaults

# This many measurements take about 250 MB in a task's hash table.
ROWS_PER_TASK = 500_000

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_managed_settings: dict[SparkSession, list[str]] = {}


def required_task_count(row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return math.ceil(row_count / ROWS_PER_TASK)


def assign_day_buckets(
    df: DataFrame,
    day: str,
    hash_columns: Sequence[str],
    pieces: Mapping[date, int] | None = None,
) -> tuple[DataFrame, int]:
    """Hash each ``day`` into task-sized buckets; return the rows and the total bucket count.

    The bucket ID is added as ``piece``. Rows with the same day and ``hash_columns`` values share a
    bucket. ``pieces`` maps each day to its bucket count; if omitted, rows are counted by day first.
    """
    if pieces is None:
        pieces = {
            key: required_task_count(count)
            for key, count in df.groupBy(day).count().collect()
        }
    *offsets, total_buckets = accumulate(pieces.values(), initial=0)
    bucket_ranges_df = df.sparkSession.createDataFrame(
        pa.table(
            {"_day": list(pieces), "_start": offsets, "_pieces": list(pieces.values())}
        ),
        "_day date, _start int, _pieces int",
    )
    joined_df = df.join(
        F.broadcast(bucket_ranges_df), F.col(day).eqNullSafe(F.col("_day")), "left"
    )
    bucket_id = F.coalesce(
        F.col("_start") + F.pmod(F.hash(*hash_columns), "_pieces"), F.lit(0)
    )
    return joined_df.withColumn("piece", bucket_id).drop(
        *bucket_ranges_df.columns
    ), max(total_buckets, 1)


def repartition_by_day(
    df: DataFrame,
    day: str,
    hash_columns: Sequence[str],
    pieces: Mapping[date, int] | None = None,
) -> DataFrame:
    """Repartition ``df`` into one partition per bucket from ``assign_day_buckets``.

    Grouping by ``piece`` and other columns, and writing the result by day, need no further shuffle.
    """
    bucketed_df, total_buckets = assign_day_buckets(df, day, hash_columns, pieces)
    return bucketed_df.repartitionById(total_buckets, "piece")


def shuffle_bypass_threshold(spark: SparkSession) -> int:
    """Return the maximum partition count at which Spark writes shuffle output without sorting.

    Above this threshold, a task buffers and spills all the rows it scans.
    """
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def day_batches(
    spark: SparkSession, pieces: Mapping[date, int]
) -> list[dict[date, int]]:
    """Group days and their bucket counts (``pieces``) into batches to shuffle one at a time.

    Each batch stays within ``shuffle_bypass_threshold``; a day that exceeds it gets its own batch.
    """
    threshold = shuffle_bypass_threshold(spark)
    batches: list[dict[date, int]] = []
    for day, bucket_count in sorted(pieces.items()):
        if not batches or sum(batches[-1].values()) + bucket_count > threshold:
            batches.append({})
        batches[-1][day] = bucket_count
    return batches


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 32) -> Iterator[None]:
    """Temporarily enable concurrent writers, so a task keeps one file open per output partition.

    Spark would otherwise sort all of a task's rows by partition, which takes about 40 times their
    stored size in memory. It falls back to sorting the remaining rows once ``open_files`` files are
    open. A limit already configured on the session takes precedence.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(open_files)}
    # A write planned without a sort needs the setting, so only the last thread to exit unsets it.
    with _lock:
        if not _active_writes[spark]:
            _managed_settings[spark] = set_defaults(spark, settings)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                for key in reversed(_managed_settings.pop(spark)):
                    spark.conf.unset(key)
