"""Cut a corpus into shards of near-equal bytes by histogram sort, with built-in functions only.

Candidate boundaries, the probes, are tried on a narrow table of keys and sizes. One aggregation
counts the exact bytes below all of them, and the gap that holds a shard's ideal end gets finer
probes until one is close enough. The documents themselves are then exchanged once.

A boundary is a key and a tie-breaker, so a key that holds much of the corpus is cut like any range.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.llm.batches import (
    doc_id_column,
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
)
from dustline.sources.workspace import Workspace

LEAST_KEY, GREATEST_KEY = -(2**63), 2**63 - 1

# A key, and the tie-breaker that orders the rows which share it.
Position = tuple[int, int]
_FIRST = (LEAST_KEY, LEAST_KEY)
_LAST = (GREATEST_KEY, GREATEST_KEY)


class Splitter(NamedTuple):
    """A cut after the rows up to the position ``last``, and what lies below it."""

    last: Position
    rows: int
    size: int


class _HistogramBucket(NamedTuple):
    """The rows between two neighbouring probes, none of them outside ``first`` to ``last``."""

    first: Position
    last: Position
    rows: int
    size: int

    @property
    def has_one_key(self) -> bool:
        return self.first[0] == self.last[0]


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``size``, a ``shard`` from 0 and a ``slot`` that counts from 0 within it.

    A document's size is its UTF-8 bytes plus one, so a null or empty text has size 1. Shards and
    slots follow the integer ``key``, nulls first, and then the id. The default key shuffles the
    corpus and is equal for equal texts. Rows with one key stay together unless they outweigh both
    the tolerance and the largest document; then they are split by id, over shards and over tasks.

    Every shard ends within ``tolerance``, as a share of a shard's bytes, of where it ideally would,
    or else as near as rows that must stay together allow, such as those equal in key and id.
    Shards may thus be empty. A large shard is sorted by several tasks.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    text = text_or_empty(text_col)
    doc_id = doc_id_column(id_col)
    key = F.coalesce(
        F.xxhash64(text) if key is None else key.cast("long"), F.lit(LEAST_KEY)
    )
    tie = F.coalesce(doc_id, F.lit(LEAST_KEY))
    size = F.octet_length(text).cast("long") + 1
    runs_per_shard = -(-get_shuffle_partitions(docs.sparkSession) // shards)
    runs = shards * runs_per_shard
    with Workspace(docs.sparkSession, "shard-keys") as workspace:
        narrow = docs.select(key.alias("key"), tie.alias("tie"), size.alias("size"))
        splitters = find_splitters(
            workspace.store(narrow), runs, tolerance * runs_per_shard
        )

    # A cut below all rows has no position: it only makes the first runs empty.
    cuts = [splitter.last for splitter in splitters if splitter.rows]
    starts = [0, *(splitter.rows for splitter in splitters)]
    first_slots = [
        rows - starts[run - run % runs_per_shard] for run, rows in enumerate(starts)
    ]
    order = unique_column_name(docs, "order")
    run = unique_column_name(docs, "run")
    keyed = docs.withColumn(order, key)
    rank = count_boundaries_below(cuts, F.col(order), tie) + (
        len(splitters) - len(cuts)
    )
    exchanged = keyed.withColumn(run, rank).repartitionById(runs, F.col(run))
    place = (
        F.row_number().over(Window.partitionBy(run).orderBy(order, doc_id, text)) - 1
    )
    columns = {
        "size": size,
        "shard": F.floor(F.col(run) / runs_per_shard).cast("int"),
        "slot": F.get(_array_literal(first_slots, "array<long>"), F.col(run)) + place,
    }
    return exchanged.withColumns(columns).drop(order, run)


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write a folder per shard, whose Parquet files, taken by name, are in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


def find_splitters(
    rows: DataFrame, parts: int, tolerance: float, probes: int = 4096
) -> list[Splitter]:
    """The cuts that divide ``rows`` (key, tie, size) into ``parts`` ranges of equal size.

    Each pass spends about ``probes`` new probes, and at least eight on every unsettled gap. It
    collects one row per probe, whatever the size of the table. A gap is not refined if it holds one
    position, or one key that is no larger than the largest row.
    """
    bounds = rows.agg(F.min("key"), F.max("key"), F.sum("size"), F.max("size")).first()
    least, greatest, total, largest = bounds
    if not total:
        return [Splitter(_FIRST, 0, 0)] * (parts - 1)
    tried = set(
        _generate_probes(
            (least, LEAST_KEY), (greatest, GREATEST_KEY), max(probes, 8 * parts)
        )
    )
    heavy: set[int] = set()
    while True:
        gaps = _build_histogram(rows, sorted(tried))
        sizes = list(accumulate((gap.size for gap in gaps), initial=0))
        counts = list(accumulate((gap.rows for gap in gaps), initial=0))
        edges = [_FIRST, *(gap.last for gap in gaps)]
        heavy.update(
            gap.first[0] for gap in gaps if gap.has_one_key and gap.size > largest
        )
        splitters, unsettled, tried = [], set(), set()
        for part in range(1, parts):
            ideal = total * part / parts
            above = bisect_left(sizes, ideal)
            nearest = min(above - 1, above, key=lambda edge: abs(sizes[edge] - ideal))
            splitters.append(Splitter(edges[nearest], counts[nearest], sizes[nearest]))
            tried.update(edges[above - 1 : above + 1])
            gap = gaps[above - 1]
            is_whole = (
                gap.first == gap.last or gap.has_one_key and gap.first[0] not in heavy
            )
            if abs(sizes[nearest] - ideal) > tolerance * total / parts and not is_whole:
                unsettled.add(gap)
        if not unsettled:
            return splitters
        for gap in unsettled:
            tried.update(
                _generate_probes(gap.first, gap.last, max(8, probes // len(unsettled)))
            )


def count_boundaries_below(
    boundaries: Sequence[Position], key: Column, tie: Column
) -> Column:
    """How many of the sorted ``boundaries`` are less than (``key``, ``tie``), by binary search."""
    entries = [dict(zip(("key", "tie"), boundary)) for boundary in boundaries]
    table = _array_literal(entries, "array<struct<key: long, tie: long>>")
    position = F.struct(key.cast("long").alias("key"), tie.cast("long").alias("tie"))
    steps = [1 << bit for bit in reversed(range(max(1, len(boundaries).bit_length())))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(table, count + step - 1) < position, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _generate_probes(first: Position, last: Position, count: int) -> list[Position]:
    """Evenly spaced probes: after whole keys or, if there is only one key, within it."""

    def spaced(least: int, greatest: int) -> list[int]:
        return [least + (greatest - least) * step // count for step in range(1, count)]

    if first[0] < last[0]:
        return [(key, GREATEST_KEY) for key in spaced(first[0], last[0])]
    return [(first[0], tie) for tie in spaced(first[1], last[1])]


def _build_histogram(
    rows: DataFrame, probes: Sequence[Position]
) -> list[_HistogramBucket]:
    """The gaps between neighbouring probes that hold anything, in order."""
    # Keys and ties get their extremes apart, because those of a struct would need a sort.
    bins = rows.groupBy(
        count_boundaries_below(probes, F.col("key"), F.col("tie")).alias("gap")
    ).agg(
        F.struct(F.min("key"), F.min("tie")),
        F.struct(F.max("key"), F.max("tie")),
        F.count("*"),
        F.sum("size"),
    )
    ends = [*probes, _LAST]
    return [
        _HistogramBucket(tuple(first), min(tuple(last), ends[gap]), count, size)
        for gap, first, last, count, size in sorted(bins.collect())
    ]


def _array_literal(values: list, kind: str) -> Column:
    """A constant array that is one node of the plan, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), kind)
