"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. The encoding of a prefix is therefore that of a shorter prefix plus the one token
that can follow it, and its count is that prefix's count plus one. Once the counts are stored,
truncation and token budget queries are lookups.
"""

import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dustline.llm.batches import apply_text_udf, text_or_empty
from dustline.llm.encoding import (
    BYTES_PER_CALL,
    ChunkCache,
    RaggedArray,
    is_plain_byte_bpe,
    load_tokenizer,
    to_ragged_array,
    broadcast_tokenizer,
)

PAIR_CACHE_SIZE = 300_000

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}


def with_prefix_counts(
    docs: DataFrame, tokenizer: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``prefix_counts`` array whose element i is the token count of the first i characters.

    Each count matches the ``tokenizers`` library on that prefix alone, with no special tokens
    added; a special token that appears in the text counts as one token. A null or empty text
    yields ``[0]``. ``tokenizer`` is the JSON file of a byte-level BPE. Does not shuffle.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer)
    if not is_plain_byte_bpe(definition.value):
        raise ValueError("prefix counts need a byte-level BPE without a normalizer")

    def compute_prefix_counts(texts: pa.Array) -> pa.Array:
        deltas, offsets = _get_count_delta_cache(definition.value)(texts)
        list_offsets = offsets + np.arange(len(offsets))
        counts = np.zeros(list_offsets[-1], np.int32)
        for row, (start, end) in enumerate(zip(offsets, offsets[1:]), start=1):
            np.cumsum(deltas[start:end], out=counts[start + row : end + row])
        return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), counts)

    counts = apply_text_udf(
        docs.sparkSession,
        compute_prefix_counts,
        text_or_empty(text_col),
        "array<int>",
        BYTES_PER_CALL,
    )
    return docs.withColumn("prefix_counts", counts)


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column, num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    index = F.least(F.greatest(F.lit(num_chars), F.lit(0)), F.size(counts) - 1)
    return F.get(counts, index.cast("int")).cast("long")


def longest_prefix(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix that fits in ``budget`` tokens.

    Returns 0 if the budget is below one token. Counts are not monotonic: they can decrease as a
    word is completed, so the result may lie beyond the first prefix that exceeds the budget.
    """
    budget = F.greatest(F.lit(budget), F.lit(0))
    within_budget = F.transform(F.reverse(counts), lambda count: count <= budget)
    position_from_end = F.when(total_tokens(counts) <= budget, 1).otherwise(
        F.array_position(within_budget, True)
    )
    return F.size(counts) - position_from_end


def truncate_to_budget(text: Column, counts: Column, budget: Column | int) -> Column:
    """Truncate ``text`` to the longest prefix that fits in ``budget`` tokens."""
    return F.left(text, longest_prefix(counts, budget).cast("int"))


@lru_cache(maxsize=1)
def _get_count_delta_cache(definition: str) -> ChunkCache:
    tokenizer = load_tokenizer(definition)
    return ChunkCache(tokenizer, PrefixCounter(tokenizer).steps)


class PrefixCounter:
    """Counts the tokens in every prefix of a string, including the empty and the full string."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._is_encoding)

    def steps(self, chunks: list[str]) -> RaggedArray:
        """Return the token count delta for each character of each chunk."""
        counts, offsets = to_ragged_array([self.counts(chunk) for chunk in chunks])
        deltas = np.delete(np.diff(counts), offsets[1:-1] - 1)
        return deltas, offsets - np.arange(len(offsets))

    def counts(self, text: str) -> list[int]:
        """Return the token count of every prefix of ``text``."""
        if _LATIN_WORD.fullmatch(text):
            return self._of_word(text)
        counts, offset = [0], 0
        for match in self._special.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            counts[offset:] = self._of_words(
                text[offset : match.end() - 1], counts[offset]
            )
            counts.append(counts[match.start()] + 1)
            offset = match.end()
        counts[offset:] = self._of_words(text[offset:], counts[offset])
        return counts

    def _of_word(self, word: str) -> list[int]:
        """Compute the prefix counts of one word by dynamic programming over its bytes."""
        data = word.encode()
        is_valid_pair = self._may_follow
        last_tokens, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            start = end - 1
            while start and not is_valid_pair(last_tokens[start], data[start:end]):
                start -= 1
            last_tokens.append(data[start:end])
            counts.append(counts[start] + 1)
        if len(data) == len(word):
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, word)), initial=0)
        ]

    def _of_words(self, text: str, base_count: int) -> list[int]:
        """Compute the prefix counts of a text without special tokens, offset by ``base_count``."""
        counts = [base_count]
        previous_word = ""
        previous_count = 0
        for word in self._words(text):
            word_counts = self._of_word(word)
            for length, count in enumerate(word_counts[1:], start=1):
                # A very short word prefix may pre-tokenize differently: its leading space merges
                # with preceding whitespace, and a partial contraction is split.
                if length <= 2 and (word[0] == "'" or previous_word.isspace()):
                    resplit_words = self._words(previous_word + word[:length])
                    count = (
                        sum(self._of_word(part)[-1] for part in resplit_words)
                        - previous_count
                    )
                counts.append(base_count + count)
            base_count = base_count + word_counts[-1]
            previous_word = word
            previous_count = word_counts[-1]
        return counts

    def _words(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _is_encoding(self, left: bytes, right: bytes) -> bool:
        pair = [
            part.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for part in (left, right)
        ]
        if self._model.token_to_id(pair[1]) is None:
            return False
        return [token.value for token in self._model.tokenize("".join(pair))] == pair
