"""Pack documents into training sequences by Karmarkar-Karp multiway differencing."""

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.llm.batches import (
    doc_id_column,
    lengths_to_offsets,
    concat_ranges,
    text_or_empty,
    iter_text_slices,
    get_utf8_buffers,
)
from dustline.llm.encoding import (
    BYTES_PER_CALL,
    TOKEN_ID_DTYPE,
    ids_to_binary,
    encode,
    broadcast_tokenizer,
)

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long"
)
# A sequence id holds the partition id in its high bits and a counter in this many low bits.
_SEQUENCE_BITS = 36


class ItemSlice(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at token index ``first``."""

    item: int
    first: int
    length: int


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    pool_size: int = 2048,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_padding: float = 1.0,
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text is one token.
    Documents longer than a sequence are split into full sequences and a remainder. Whole documents
    and remainders are packed ``pool_size`` at a time within the task that read them, which avoids a
    shuffle and bounds memory use.

    Pieces are split further only if a pool's padding ratio would exceed ``max_padding``, which
    never happens with the default. For any length distribution, a pool ends up within that ratio
    or with less than one sequence of padding.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores them as little-endian
    unsigned 32-bit integers. Duplicate rows are each packed, null ids are preserved, and other
    columns are dropped. Each partition is sorted first so that task retries are deterministic.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must be from 0 to 1")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], BYTES_PER_CALL):
                rows = batch[row_slice]
                partition_id = rows["partition"][0].as_py()
                packer = packer or _Packer(
                    partition_id, capacity, pool_size, max_padding
                )
                token_ids, offsets = encode(
                    tokenizer_broadcast.value, rows["text"], end_id
                )
                yield from packer.add(
                    _split_documents(rows["doc_id"], token_ids, offsets, capacity)
                )
        if packer:
            yield from packer.finish()

    texts_df = docs.select(
        doc_id_column(id_col), F.make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    # Sorting by hash also mixes long and short documents when the input is clustered by length.
    sorted_df = texts_df.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with its piece offsets and ``ids`` padded to ``capacity``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.rpad(token_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        )
    )


def partition_balanced_bins(
    sizes: Sequence[int], num_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_bins`` balanced bins and return (load, items) for each.

    Each item starts as a partial partition with one non-empty bin. The two partitions with the
    greatest imbalance are merged, pairing the heaviest bin of one with the lightest of the other,
    until one remains. A partition is a heap of only its non-empty bins, so the cost of a merge is
    bounded by its smaller side.
    """
    heap = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            heap
        ), heappop(heap)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort()
        num_to_merge = max(0, len(larger) + len(smaller) - num_bins)
        lightest_bins = [heappop(larger) for _ in range(num_to_merge)]
        merged_bins = [
            (a[0] + b[0], a[1] + b[1]) for a, b in zip(reversed(lightest_bins), smaller)
        ]
        for bin_entry in merged_bins + smaller[num_to_merge:]:
            heappush(larger, bin_entry)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged_bins))
        min_load = larger[0][0] if len(larger) == num_bins else 0
        heappush(heap, (min_load - max_load, tiebreaker, max_load, larger))
    return heap[0][3] if heap else []


def pack_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced bins of at most ``capacity``, which no single item may exceed.

    The bin count starts at a lower bound. Items in overflowing bins are repartitioned into at
    least one more bin than they occupied, until all fit. Returns the item indices of each bin.
    """
    bins, remaining_items = [], list(range(len(sizes)))
    while remaining_items:
        remaining_sizes = [sizes[item] for item in remaining_items]
        num_bins = max(
            -(-sum(remaining_sizes) // capacity),
            sum(2 * size > capacity for size in remaining_sizes),
        )
        overflow_items = []
        for load, indices in partition_balanced_bins(remaining_sizes, num_bins):
            items = [remaining_items[index] for index in indices]
            if load <= capacity:
                bins.append(items)
            else:
                overflow_items += items
        remaining_items = overflow_items
    return bins


def pack_bins_with_splitting(
    sizes: Sequence[int], capacity: int, max_padding: float
) -> list[list[ItemSlice]]:
    """Run ``pack_bins``, then redistribute the lightest bins as needed to meet ``max_padding``.

    Some inputs cannot pack well without splitting, e.g. when every item is just over half a bin.
    Items from removed bins are split across the rest, most free space first, to limit splits.
    """

    def get_load(item_slices: list[ItemSlice]) -> int:
        return sum(item_slice.length for item_slice in item_slices)

    unsplit_bins = pack_bins(sizes, capacity)
    bins = sorted(
        ([ItemSlice(item, 0, sizes[item]) for item in items] for items in unsplit_bins),
        key=get_load,
    )
    total_size, num_bins = sum(sizes), len(bins)
    while (
        total_size <= (num_bins - 1) * capacity
        and total_size < (1 - max_padding) * num_bins * capacity
    ):
        num_bins -= 1
    removed_bins = bins[: len(bins) - num_bins]
    retained_bins = bins[len(bins) - num_bins :]
    open_bins, free_space = iter(retained_bins), 0
    for item, start, size in chain.from_iterable(removed_bins):
        while start < size:
            if not free_space:
                target_bin = next(open_bins)
                free_space = capacity - get_load(target_bin)
            length = min(free_space, size - start)
            target_bin.append(ItemSlice(item, start, length))
            start = start + length
            free_space = free_space - length
    return retained_bins


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each encoded document into pieces of ``capacity`` tokens plus any remainder."""
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    piece_offsets = np.append(offsets[doc_indices] + starts, offsets[-1])
    columns = [
        doc_ids.take(doc_indices),
        starts,
        np.diff(piece_offsets),
        doc_lengths[doc_indices],
        ids_to_binary(token_ids, piece_offsets),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def _split_pieces(
    pieces: pa.RecordBatch, item_slices: Sequence[ItemSlice]
) -> pa.RecordBatch:
    """Return one piece per slice. ``item_slices`` must be sorted and fully cover ``pieces``."""
    row_indices, slice_starts, lengths = map(np.array, zip(*item_slices))
    starts = pieces["start"].to_numpy()[row_indices] + slice_starts
    token_ids = ids_to_binary(
        get_utf8_buffers(pieces["ids"])[0].view(TOKEN_ID_DTYPE),
        lengths_to_offsets(lengths),
    )
    columns = [
        pieces["doc_id"].take(row_indices),
        starts,
        lengths,
        pieces["doc_tokens"].take(row_indices),
        token_ids,
    ]
    return pa.record_batch(columns, names=pieces.schema.names)


class _Packer:
    """Assigns one partition's pieces to sequences, buffering less than one pool between calls."""

    def __init__(
        self, partition_id: int, capacity: int, pool_size: int, max_padding: float
    ):
        self._capacity = capacity
        self._pool_size = pool_size
        self._max_padding = max_padding
        self._next_sequence = partition_id << _SEQUENCE_BITS
        self._waiting: list[pa.RecordBatch] = []

    def add(self, pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_full = pieces["length"].to_numpy() == self._capacity
        yield from self._place(pieces, np.flatnonzero(is_full)[:, None].tolist())
        pool = pa.concat_batches([*self._waiting, pieces.filter(~is_full)])
        while pool.num_rows >= self._pool_size:
            yield from self._pack(pool[: self._pool_size])
            pool = pool[self._pool_size :]
        self._waiting = [pool]

    def finish(self) -> Iterator[pa.RecordBatch]:
        return self._pack(pa.concat_batches(self._waiting))

    def _pack(self, pool: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bins = pack_bins_with_splitting(
            pool["length"].to_pylist(), self._capacity, self._max_padding
        )
        if item_slices := sorted(chain.from_iterable(bins)):
            row_by_slice = {
                item_slice: row_index
                for row_index, item_slice in enumerate(item_slices)
            }
            row_bins = [
                [row_by_slice[item_slice] for item_slice in bin_slices]
                for bin_slices in bins
            ]
            yield from self._place(_split_pieces(pool, item_slices), row_bins)

    def _place(
        self, pieces: pa.RecordBatch, bins: list[list[int]]
    ) -> Iterator[pa.RecordBatch]:
        lengths = pieces["length"].to_pylist()
        row_indices, sequence_ids, offsets = [], [], []
        for sequence_id, bin_rows in enumerate(bins, start=self._next_sequence):
            offset = 0
            for row_index in bin_rows:
                row_indices.append(row_index)
                sequence_ids.append(sequence_id)
                offsets.append(offset)
                offset += lengths[row_index]
        self._next_sequence += len(bins)
        if row_indices:
            batch = pieces.take(row_indices).append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield batch.append_column("offset", pa.array(offsets))
