"""Find near-duplicate groups by exact, tiled comparison of 64-bit SimHash fingerprints.

Distinct fingerprints are grouped into tiles of equal popcount. Two tiles are compared with one
vectorized XOR and bit count over all their members, and are skipped if their popcounts differ by
more than the Hamming radius.

That alone would still be quadratic in corpus size, so tiles are built within hash buckets (lanes).
Fingerprints within the radius match in at least one of radius + 1 bit bands. Each band's value is
hashed to a bucket, so they share at least one bucket and no edge is missed.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dustline.llm.batches import (
    doc_id_column,
    apply_text_udf,
    ship_library,
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
)
from dustline.llm.components import find_connected_components
from dustline.sources.workspace import Workspace, materialize

SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_ROWS_PER_BATCH = 64


def fingerprint(spark: SparkSession, text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null ``text`` as a long.

    The text is split on ASCII whitespace, and A to Z are lowercased. Each shingle of
    ``shingle_words`` words, or all words if there are fewer, is joined by spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so a text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        packed_hashes = b"".join(
            _simhash(content, shingle_words) for content in contents
        )
        return pa.array(np.frombuffer(packed_hashes, "<i8"))

    return apply_text_udf(spark, compute_fingerprints, text, "long")


def near_duplicate_groups(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the minimum id in the connected component, and is null only if all its ids are null. Null and
    empty texts have fingerprint 0, which is treated like any other. Duplicate rows are preserved
    and other columns are dropped.
    """
    members_df, representatives_df = _cluster_by_fingerprint(
        docs, radius, shingle_words, id_col, text_col
    )
    return members_df.join(representatives_df, "fingerprint").select(
        F.col("row.doc_id"), "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per group from ``near_duplicate_groups``.

    The row with the minimum id is kept, with nulls last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and text.
    """
    _, representatives_df = _cluster_by_fingerprint(
        docs, radius, shingle_words, id_col, text_col
    )
    row_key_col = unique_column_name(docs, "row")
    row_number_col = unique_column_name(docs, "copy")
    representative_keys_df = representatives_df.select(
        F.col("leader").cast("string").alias(row_key_col)
    ).distinct()
    # Spark also applies the window limit before the shuffle, so a heavily duplicated row does not
    # become a hot key. Casting the key to string lets the join reuse the same partitioning.
    return (
        docs.withColumn(row_key_col, _row_key(id_col, text_col).cast("string"))
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(row_key_col).orderBy(row_key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(representative_keys_df, row_key_col)
        .drop(row_key_col, row_number_col)
    )


def find_hamming_edges(
    fingerprints_df: DataFrame,
    radius: int,
    tile_size: int = 1024,
    lane_size: int = 8192,
) -> DataFrame:
    """Return edges (a, b) that connect fingerprints within Hamming distance ``radius``.

    Fingerprints must be distinct. Each band has one bucket per ``lane_size`` fingerprints. A skewed
    bucket gets more tiles rather than larger ones, and its tile pairs are distributed across all
    tasks. Each tile pair emits a spanning forest, so a dense group does not emit all its pairs.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    spark = fingerprints_df.sparkSession
    simhash = F.col("fingerprint")
    ship_library(spark)
    buckets_per_band = 1 + fingerprints_df.count() // lane_size
    band_masks = [
        sum(1 << bit for bit in range(band, 63, radius + 1))
        for band in range(radius + 1)
    ]
    bucket_ids = [
        F.pmod(F.xxhash64(simhash.bitwiseAND(mask)), buckets_per_band)
        + band * buckets_per_band
        for band, mask in enumerate(band_masks)
    ]
    bucketed_df = fingerprints_df.select(
        simhash,
        F.explode(F.array(*bucket_ids)).alias("lane"),
        F.bit_count(simhash).alias("ones"),
    )
    tile_counts_df = bucketed_df.groupBy("lane", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles_df = (
        bucketed_df.join(tile_counts_df, ["lane", "ones"])
        .groupBy("lane", "ones", F.pmod(F.xxhash64(simhash), "tiles").alias("tile"))
        .agg(F.collect_list(simhash).alias("members"))
    )
    candidate_popcount = F.explode(F.sequence("ones", F.col("ones") + radius))
    tile_pairs_df = (
        tiles_df.withColumn("other_ones", candidate_popcount)
        .join(
            tiles_df.toDF("lane", "other_ones", "other_tile", "others"),
            ["lane", "other_ones"],
        )
        .filter(
            (F.col("ones") < F.col("other_ones"))
            | (F.col("tile") <= F.col("other_tile"))
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(batch["members"], batch["others"]):
                a, b = _tile_spanning_forest(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
                if len(a):
                    yield pa.record_batch({"a": a, "b": b})

    repartitioned_df = tile_pairs_df.select("members", "others").repartition(
        get_shuffle_partitions(spark)
    )
    return repartitioned_df.mapInArrow(compare_tiles, "a long, b long")


def _cluster_by_fingerprint(
    docs: DataFrame, radius: int, shingle_words: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize each ``row``'s fingerprint and each fingerprint's representative (``leader``)."""
    spark = docs.sparkSession
    simhash = fingerprint(spark, text_or_empty(text_col), shingle_words).alias(
        "fingerprint"
    )
    members_df = materialize(
        docs.select(_row_key(id_col, text_col).alias("row"), simhash)
    )
    with Workspace(spark, "simhash") as workspace:
        fingerprints_df = workspace.store(
            members_df.groupBy("fingerprint").agg(F.min("row").alias("row"))
        )
        components_df = find_connected_components(
            find_hamming_edges(fingerprints_df.select("fingerprint"), radius), workspace
        )
        connected_df = workspace.store(
            fingerprints_df.join(
                components_df.toDF("fingerprint", "root"), "fingerprint"
            )
        )
        min_rows_df = workspace.store(
            connected_df.groupBy("root").agg(F.min("row").alias("leader"))
        )
        assignments_df = connected_df.join(min_rows_df, "root").select(
            "fingerprint", "leader"
        )
        representatives_df = fingerprints_df.join(
            assignments_df, "fingerprint", "left"
        ).select("fingerprint", F.coalesce("leader", "row").alias("leader"))
        return members_df, materialize(representatives_df)


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes duplicate ids by text hash."""
    doc_id = doc_id_column(id_col)
    content_hash = F.xxhash64(text_or_empty(text_col))
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, content_hash.alias("content")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _tile_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest connecting the fingerprints of two tiles within ``radius``."""
    within_radius = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), _ROWS_PER_BATCH):
        row_slice = slice(start, start + _ROWS_PER_BATCH)
        within_radius[row_slice] = (
            np.bitwise_count((left[row_slice, None] ^ right).view(np.uint64)) <= radius
        )
    left_indices, right_indices = np.divmod(np.flatnonzero(within_radius), len(right))
    nodes, edges = np.unique(
        np.stack([left[left_indices], right[right_indices]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (crosses_components := roots[edges[0]] != roots[edges[1]]).any():
        edges = edges[:, crosses_components]
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
