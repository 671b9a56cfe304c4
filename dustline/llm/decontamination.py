"""Detect benchmark contamination using approximate string matching with a pigeonhole filter.

An item allowed k edits is split into k + 1 pieces, so any match within that distance contains at
least one piece exactly. An Aho-Corasick automaton finds all piece hits in one pass. Myers'
bit-parallel edit distance then verifies them in two stages: first the group of pieces around each
hit, vectorised in NumPy, then the full item for the remaining candidates. The first stage has no
false negatives: if every group of g pieces had g errors, the item would have more than k.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.llm.batches import (
    iter_bounded_slices,
    doc_id_column,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    text_or_empty,
    unique_column_name,
)
from dustline.llm.edit_distance import (
    ALPHABET_SIZE,
    WORD_BITS,
    find_best_match,
    batch_min_distances,
    build_symbol_masks,
)
from dustline.sources.workspace import materialize

MATCHES_SCHEMA = "array<struct<item_id: long, distance: long, start: long, end: long>>"
_MATCH_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "distance", "start", "end")]
)
_PIECES_PER_GROUP = 3
_HITS_AT_ONCE = 8192
_SPACE = ord(" ")

BenchmarkItems = tuple[tuple[int | None, str], ...]


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.125,
    min_length: int = 20,
    block_characters: int = 1_000_000,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add a ``matches`` column of the items in each document, sorted by distance, then item id.

    Matching is case-insensitive and collapses each run of punctuation and whitespace to one space.
    An item matches if a substring of the text is within an edit distance of ``error_rate`` times
    the item's length. Its best match (the earliest on ties) is reported as ``item_id``,
    ``distance``, and ``start`` and ``end`` code point offsets into the original text.

    Texts and items that are null or contain no words never match, and items are deduplicated. Items
    shorter than ``min_length`` can occur in clean text by chance, so they match only when they
    equal the entire text.

    The benchmark is broadcast in blocks of at most ``block_characters`` (or one item), and each
    block takes one pass over the documents, without a shuffle. With multiple blocks, matches from
    all but the last are materialized and joined back on the text hash.
    """
    if not 0 <= error_rate < 1 or min_length < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_length positive"
        )
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    empty_matches = F.array().cast(MATCHES_SCHEMA)
    items = benchmark.select(
        doc_id_column(item_id_col), F.make_valid_utf8(text_or_empty(item_text_col))
    )

    def match_block(block: BenchmarkItems) -> Column:
        broadcast_block = spark.sparkContext.broadcast(block)

        def search(texts: pa.Array) -> pa.Array:
            results = _get_piece_index(
                broadcast_block.value, error_rate, min_length
            ).search(texts.to_pylist())
            return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))

        return apply_text_udf(spark, search, text, MATCHES_SCHEMA)

    hash_col = unique_column_name(docs, "address")
    prior_col = unique_column_name(docs, "earlier")
    hashed_df = docs.withColumn(hash_col, F.sha2(text, 256))
    match_dfs = []
    match_exprs = map(
        match_block, _iter_item_blocks(items.distinct(), block_characters)
    )
    matches = next(match_exprs, empty_matches)
    for next_matches in match_exprs:
        match_dfs.append(
            materialize(hashed_df.select(hash_col, F.explode(matches).alias(prior_col)))
        )
        matches = next_matches
    if match_dfs:
        grouped_by_hash = reduce(lambda acc, df: acc.union(df), match_dfs).groupBy(
            hash_col
        )
        prior_matches_df = materialize(
            grouped_by_hash.agg(F.collect_set(prior_col).alias(prior_col))
        )
        hashed_df = hashed_df.join(prior_matches_df, hash_col, "left")
        matches = F.concat(F.coalesce(prior_col, empty_matches), matches)
    sortable_matches = F.transform(
        matches, lambda match: F.struct(match["distance"], match.alias("match"))
    )
    return hashed_df.withColumn(
        "matches", F.sort_array(sortable_matches)["match"]
    ).drop(hash_col, prior_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, where ``with_benchmark_matches`` finds no match."""
    text = text_or_empty(options.pop("text_col", "text"))
    wrapped_df = docs.select(F.struct("*").alias("row"), text.alias("text"))
    annotated_df = with_benchmark_matches(wrapped_df, benchmark, **options)
    return annotated_df.filter(F.size("matches") == 0).select("row.*")


def normalise(text: str) -> tuple[str, np.ndarray]:
    """Return ``text`` normalised for matching, and each character's offset in the original."""
    codes = _build_case_fold_table().take(_code_points(text))
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    source_offsets = np.flatnonzero(keep_mask)
    return codes[keep_mask].tobytes().decode("utf-32-le").rstrip(" "), source_offsets


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that folds case and maps non-word characters to a space."""
    table = np.arange(0x110000, dtype="<u4")
    for code in range(0x20000):
        is_word_char = unicodedata.category(chr(code))[0] in "LMN"
        table[code] = ord(chr(code).casefold()[0]) if is_word_char else _SPACE
    return table


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _iter_item_blocks(
    items: DataFrame, max_characters: int
) -> Iterator[BenchmarkItems]:
    block, block_size = [], 0
    for item_id, text in items.toLocalIterator(prefetchPartitions=True):
        if block and block_size + len(text) > max_characters:
            yield tuple(block)
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text) + 1
    if block:
        yield tuple(block)


class PieceIndex:
    """Index of the pieces in a block of items, with the piece groups used to prefilter hits."""

    def __init__(self, items: BenchmarkItems, error_rate: float, min_length: int):
        self._items: list[tuple[int | None, str, int]] = []
        self._short_items: dict[str, list[int | None]] = {}
        self._min_length = min_length
        for item_id, raw_text in items:
            if len(text := normalise(raw_text)[0]) >= min_length:
                self._items.append((item_id, text, int(len(text) * error_rate + 1e-9)))
            elif text:
                self._short_items.setdefault(text, []).append(item_id)
        postings: dict[str, list[tuple[int, int]]] = {}
        groups, masks = [], []
        for item_index, (_, text, max_distance) in enumerate(self._items):
            pieces = list(
                pairwise(
                    len(text) * i // (max_distance + 1) for i in range(max_distance + 2)
                )
            )
            for group in np.array_split(
                pieces, max(1, len(pieces) // _PIECES_PER_GROUP)
            ):
                group_start = group[0, 0]
                for start, end in group:
                    postings.setdefault(text[start:end], []).append(
                        (len(groups), end - 1 - group_start)
                    )
                # Truncating is safe: a prefix has no more errors than the full group.
                prefix = text[group_start : group[-1, 1]][:WORD_BITS]
                groups.append((item_index, group_start, len(prefix), len(group) - 1))
                masks.append(build_symbol_masks(prefix))

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._use_offsets = lengths_to_offsets(
            np.array([len(entries) for entries in postings.values()], np.int64)
        )
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        self._groups = np.array(groups, np.int64)
        self._masks = np.array(masks, np.uint64)

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the (item id, distance, start, end) matches for each text."""
        starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        joined_text, source_offsets = normalise(" ".join(texts))
        bounds = np.minimum(np.searchsorted(source_offsets, starts), len(joined_text))
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item_index, window_start, window_end in self._windows(
            joined_text, bounds
        ):
            _, pattern, max_distance = self._items[item_index]
            text_start, text_end = bounds[row : row + 2].tolist()
            text_end -= joined_text[text_end - 1] == " "
            window_start = max(window_start, text_start)
            if match := find_best_match(
                pattern,
                joined_text[window_start : min(window_end, text_end)],
                max_distance,
            ):
                distance, start, end = match
                span = (
                    source_offsets[[window_start + start, window_start + end - 1]]
                    - starts[row]
                )
                result = (distance, int(span[0]), int(span[1]) + 1)
                best_matches[row, item_index] = min(
                    result, best_matches.get((row, item_index), result)
                )
        matches = [[] for _ in texts]
        for (row, item_index), result in best_matches.items():
            matches[row].append((self._items[item_index][0], *result))
        for row in np.flatnonzero(np.diff(bounds) <= self._min_length):
            full_text = joined_text[bounds[row] : bounds[row + 1]].rstrip(" ")
            positions = (
                source_offsets[bounds[row] :][: len(full_text)] - starts[row]
            ).tolist()
            for item_id in self._short_items.get(full_text, ()):
                matches[row].append((item_id, 0, positions[0], positions[-1] + 1))
        return matches

    def _windows(self, joined_text: str, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield candidate windows as [text index, item index, start, end], merging overlaps."""
        symbols = (_code_points(joined_text) % ALPHABET_SIZE).astype(np.uint8)
        for hit_ends, posting_indices in self._piece_hits(joined_text):
            groups, end_offsets = self._uses[posting_indices].T
            item_indices, offsets, lengths, max_errors = self._groups[groups].T
            group_starts = hit_ends - end_offsets
            window_size = int((lengths + 2 * max_errors).max())
            distances = batch_min_distances(
                self._masks,
                groups,
                lengths,
                symbols,
                group_starts - max_errors,
                window_size,
            )
            rows = np.searchsorted(bounds, hit_ends, "right") - 1
            candidates = np.stack([rows, item_indices, group_starts - offsets], axis=1)[
                distances <= max_errors
            ]
            window = None
            for row, item_index, start in sorted(candidates.tolist()):
                _, pattern, max_distance = self._items[item_index]
                if (
                    not window
                    or window[:2] != [row, item_index]
                    or window[3] < start - max_distance
                ):
                    if window:
                        yield window
                    window = [row, item_index, start - max_distance, 0]
                window[3] = start + len(pattern) + max_distance
            if window:
                yield window

    def _piece_hits(self, joined_text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (end offsets, posting indices), one pair per hit and posting."""
        hits = chain.from_iterable(
            self._automaton.iter(joined_text) if self._items else ()
        )
        while len(batch := np.fromiter(islice(hits, 2 * _HITS_AT_ONCE), np.int64)):
            hit_ends, piece_ids = batch[0::2], batch[1::2]
            posting_starts = self._use_offsets[piece_ids]
            counts = self._use_offsets[piece_ids + 1] - posting_starts
            for chunk in iter_bounded_slices(
                lengths_to_offsets(counts), 2 * _HITS_AT_ONCE
            ):
                yield np.repeat(hit_ends[chunk], counts[chunk]), concat_ranges(
                    posting_starts[chunk], counts[chunk]
                )


@lru_cache(maxsize=2)
def _get_piece_index(
    items: BenchmarkItems, error_rate: float, min_length: int
) -> PieceIndex:
    return PieceIndex(items, error_rate, min_length)
