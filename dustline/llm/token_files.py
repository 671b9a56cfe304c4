"""Write a corpus as bit-packed token ids, and read it back in full or from any offset.

A token store is a directory of files in the ``bitpacking`` format, each covering a range of
document ids, plus a small Parquet table, ``manifest``, that lists them in order. Each task attempt
writes to a unique file name, and Spark commits the manifest row of only one attempt, so orphaned
files from a lost executor are never read.
"""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.llm.batches import (
    iter_bounded_slices,
    doc_id_column,
    ship_library,
    text_or_empty,
    iter_text_slices,
)
from dustline.llm.bitpacking import PackedReader, PackedWriter
from dustline.llm.encoding import (
    BYTES_PER_CALL,
    ids_to_binary,
    encode,
    load_tokenizer,
    broadcast_tokenizer,
)
from dustline.sources import files

MANIFEST_SCHEMA = "part int, file string, documents long, tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_READ = 1 << 17


def write_token_store(
    docs: DataFrame,
    location: str,
    end_id: int,
    tokenizer: str | None = None,
    block_ids: int = 1 << 15,
    parts: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize ``docs`` and write them to a new store at ``location``, sorted by document id.

    Each document ends with ``end_id``, which is the only token for a null or empty text. Null ids
    sort first, ties are broken by text hash, and duplicate rows are preserved. Other columns are
    dropped. The texts are shuffled once into ``parts`` files; by default Spark chooses the number
    from the data size. Fails if the store already exists.
    """
    if block_ids < 8 or block_ids % 8:
        raise ValueError("block_ids must be a positive multiple of 8")
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer)
    bit_width = max(
        1, end_id, *load_tokenizer(definition.value).get_vocab().values()
    ).bit_length()
    folder = files.TaskFolder.at(spark, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id, (filesystem, root) = (
            TaskContext.get().partitionId(),
            folder.open(),
        )
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bits"
        with filesystem.open_output_stream(
            posixpath.join(root, file_name), compression=None
        ) as stream:
            writer = PackedWriter(stream, bit_width, block_ids)
            for batch in chain([first_batch], batches):
                for row_slice in iter_text_slices(batch["text"], BYTES_PER_CALL):
                    encoded = encode(definition.value, batch["text"][row_slice], end_id)
                    writer.add(batch["doc_id"][row_slice], *encoded)
            doc_count, token_count = writer.finish()
        entry = [
            pa.array([partition_id], pa.int32()),
            [file_name],
            [doc_count],
            [token_count],
        ]
        yield pa.record_batch(entry, names=["part", "file", "documents", "tokens"])

    texts = docs.select(
        doc_id_column(id_col), F.make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = (
        texts.repartitionByRange(parts, *sort_keys)
        if parts
        else texts.repartitionByRange(*sort_keys)
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    manifest.write.parquet(files.join(location, "manifest"))


def read_token_store(
    spark: SparkSession, location: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents that overlap the token offset range [``start``, ``stop``), by default all.

    The ``start`` column is the document's token offset in the store, and ``ids`` holds its
    ``n_tokens`` token ids as little-endian unsigned 32-bit integers. Files and blocks that contain
    none of the selected documents are skipped.
    """
    ship_library(spark)
    folder = files.TaskFolder.at(spark, location)
    stop = np.iinfo(np.int64).max if stop is None else stop

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = folder.open()
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(
                posixpath.join(root, entry["file"])
            ) as file:
                yield from _iter_document_batches(
                    PackedReader(file), entry["before"], start, stop
                )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        files.join(location, "manifest")
    )
    # An unpartitioned window is safe here because the manifest has only one row per file.
    file_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    selected_files = manifest.withColumn("before", file_offset).filter(
        F.greatest("before", F.lit(start))
        < F.least(F.col("before") + F.col("tokens"), F.lit(stop))
    )
    return selected_files.repartition(max(1, len(manifest.inputFiles()))).mapInArrow(
        read_partition, DOCUMENTS_SCHEMA
    )


def _iter_document_batches(
    reader: PackedReader, file_offset: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents that overlap [``start``, ``stop``), a few blocks at a time.

    ``file_offset`` is the number of tokens in all preceding files.
    """
    start_index = int(np.searchsorted(reader.starts[1:], start - file_offset, "right"))
    stop_index = int(np.searchsorted(reader.starts[:-1], stop - file_offset, "left"))
    starts = reader.starts[start_index : stop_index + 1]
    doc_ids = reader.doc_ids[start_index:stop_index]
    for row_slice in iter_bounded_slices(starts, _IDS_PER_READ):
        offsets = starts[row_slice.start : row_slice.stop + 1]
        token_ids = ids_to_binary(
            reader.ids(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )
        columns = [
            doc_ids[row_slice],
            file_offset + offsets[:-1],
            np.diff(offsets),
            token_ids,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
