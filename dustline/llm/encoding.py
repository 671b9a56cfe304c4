"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE never merges across word boundaries, so texts are split into chunks there and each
worker encodes only its cache misses. The ids are identical to those from encoding the whole text.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dustline.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    ship_library,
    get_utf8_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_CHUNKS = 400_000
# Every call scans the whole chunk cache, so pass this much text per call to amortize the cost.
BYTES_PER_CALL = 4 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

# A flat values array and the offsets that delimit each text's or chunk's values.
RaggedArray = tuple[np.ndarray, np.ndarray]


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition, read from ``$TOKENIZER_DIR`` by default."""
    ship_library(spark)
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text("utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_bpe(definition: str) -> bool:
    """Return whether a tokenizer is a byte-level BPE with the default regex and no extra options."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


class ChunkCache:
    """Caches the result of ``compute`` per distinct chunk and concatenates the results per text."""

    def __init__(
        self, tokenizer: Tokenizer, compute: Callable[[list[str]], RaggedArray]
    ):
        self._compute = compute
        self._chunks = pa.array([], pa.large_string())
        self._values = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
        # Split before whitespace, and between a letter and a punctuation mark.
        split_table = np.zeros((256, 256), bool)
        split_table[0x21:, list(b" \t\r\n")] = True
        split_table[
            np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
        ] = True
        for token in tokenizer.get_added_tokens_decoder().values():
            for byte_pair in pairwise(token.content.encode()):
                split_table[byte_pair] = False
        self._cuts = split_table.ravel()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = get_utf8_buffers(texts)
        chunk_offsets = self._edges(data, text_offsets)
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        indices = self._learn(
            pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
        )
        lengths = np.diff(self._offsets)[indices]
        values = self._values.take(concat_ranges(self._offsets[indices], lengths))
        self._forget()
        return (
            values,
            lengths_to_offsets(lengths)[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # Only these lead bytes can start a non-ASCII space, which merges with following whitespace.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Compute and cache any uncached ``chunks``, and return the cache index of every chunk."""
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        if (
            new_chunks := encoded.dictionary[num_cached:]
            .to_numpy(zero_copy_only=False)
            .tolist()
        ):
            values, offsets = self._compute(new_chunks)
            self._values = np.concatenate([self._values, values])
            self._offsets = np.concatenate(
                [self._offsets, self._offsets[-1] + offsets[1:]]
            )
            self._chunks = encoded.dictionary
        return encoded.indices.to_numpy()[num_cached:]

    def _forget(self) -> None:
        """Evict the newest entries when over capacity, as frequent chunks tend to appear early."""
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._chunks = self._chunks[: REMEMBERED_CHUNKS * 3 // 4]
            self._offsets = self._offsets[: len(self._chunks) + 1]
            self._values = self._values[: self._offsets[-1]]


def to_ragged_array(rows: list[list[int]]) -> RaggedArray:
    """Flatten lists of integers into a (values, offsets) pair."""
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], RaggedArray]:
    tokenizer = load_tokenizer(definition)

    def encode_texts(texts: pa.Array) -> RaggedArray:
        encoded = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return to_ragged_array([encoding.ids for encoding in encoded])

    def encode_chunks(chunks: list[str]) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(chunks), 512):
            batch = chunks[start : start + 512]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    return (
        ChunkCache(tokenizer, encode_chunks)
        if is_plain_byte_bpe(definition)
        else encode_texts
    )


def encode(definition: str, texts: pa.Array, eos_id: int) -> RaggedArray:
    """Return each text's token ids followed by ``eos_id``, with no other special tokens added."""
    ids, offsets = _get_encoder(definition)(texts)
    return np.insert(
        ids.astype(TOKEN_ID_DTYPE), offsets[1:], eos_id
    ), offsets + np.arange(len(offsets))


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each id sequence as a binary value of little-endian unsigned 32-bit integers."""
    offsets_buffer = pa.array(offsets * TOKEN_ID_DTYPE.itemsize, pa.int32()).buffers()[
        1
    ]
    data_buffer = pa.py_buffer(np.ascontiguousarray(ids, TOKEN_ID_DTYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )
