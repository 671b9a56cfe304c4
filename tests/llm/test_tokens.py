"""Test encoding, prefix counts, packing and token files against the tokenizer library."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dustline.llm import bitpacking, encoding, packing, token_counts, token_files
from tests.builders import fail_first_task_attempt, collect_tuples, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    unpack_token_ids,
    sort_rows,
    reference_token_ids,
    enumerate_texts,
    physical_plan,
    generate_text,
    tokenizer_file,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'.,!<|>-0é한😀\x00",
    *[
        "  ",
        "a",
        "re",
        "ll",
        "s",
        "ve",
        "the",
        " The",
        "ing",
        "2025",
        "<|endoftext|>",
        "<|endof",
    ],
]
TRICKY_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file().read_text("utf-8")


def split(values, offsets) -> list[list[int]]:
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TRICKY_TEXTS, min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(definition, texts):
    actual = split(*encoding.encode(definition, pa.array(texts), 7))
    assert actual == [[*reference_token_ids(text), 7] for text in texts]


def test_cache_eviction_does_not_change_token_ids(definition, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_CHUNKS", 40)
    for seed in range(5):
        text = generate_text(seed, 200)
        actual = split(*encoding.encode(definition, pa.array(["skipped", text])[1:], 7))
        assert actual == [[*reference_token_ids(text), 7]]


def test_prefix_counts_match_reference_tokenizer(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [
        "-" * 150,
        "a" * 70,
        " " * 40 + "x",
        "they'll've  \n\n 're",
        generate_text(1, 80),
    ]
    counts_df = token_counts.with_prefix_counts(
        make_documents(spark, enumerate_texts(*texts))
    )
    for text, counts in collect_tuples(counts_df, "text", "prefix_counts"):
        assert counts == [
            len(reference_token_ids(text[:end])) for end in range(len(text) + 1)
        ], text


def test_prefix_counts_handle_edge_case_rows(spark):
    counts_df = token_counts.with_prefix_counts(
        make_documents(spark, EDGE_CASE_ROWS, "prefix_counts")
    )
    counts = F.col("prefix_counts")
    actual = collect_sorted(
        counts_df, "doc_id", F.size(counts), token_counts.total_tokens(counts)
    )
    assert actual == sort_rows(
        (i, len(t or "") + 1, len(reference_token_ids(t))) for i, t in EDGE_CASE_ROWS
    )
    assert token_counts.with_prefix_counts(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text",
    # Counts for the second text are non-monotonic: they drop at each word end, then jump past the prior value.
    [
        "An extraordinary internationalization, 한글!",
        "extraordinary뷁 beautiful뷁 knowledge뷁",
    ],
)
def test_truncation_and_prefix_lookup_use_stored_counts(spark, tmp_path, text):
    token_counts.with_prefix_counts(make_documents(spark, [(1, text)])).write.parquet(
        f"{tmp_path}/t"
    )
    input_df = spark.read.parquet(f"{tmp_path}/t").withColumn(
        "n", F.explode(F.lit([*range(-1, 50)]))
    )
    counts, n = F.col("prefix_counts"), F.col("n")
    truncated_col = token_counts.truncate_to_budget(F.col("text"), counts, n)
    result_df = input_df.select(
        n, truncated_col, token_counts.tokens_in_prefix(counts, n)
    )
    assert "Python" not in physical_plan(result_df)
    for n, truncated_text, num_tokens in result_df.collect():
        valid_prefixes = [
            text[:end]
            for end in range(len(text) + 1)
            if len(reference_token_ids(text[:end])) <= n
        ]
        assert (truncated_text, num_tokens) == (
            max(valid_prefixes, default=""),
            len(reference_token_ids(text[: max(n, 0)])),
        )


def test_prefix_counts_require_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.with_prefix_counts(
            make_documents(spark, []), tokenizer_file("word_bpe_49k.json")
        )


def test_differencing_method_matches_known_partitions():
    def get_bin_loads(sizes, num_bins):
        return sorted(
            load for load, _ in packing.partition_balanced_bins(sizes, num_bins)
        )

    # Greedily filling the least-loaded bin would give 13 and 17.
    assert get_bin_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert get_bin_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert len(packing.pack_bins([8, 7, 6, 5, 4], 16)) == 2
    assert len(packing.pack_bins([8, 7, 6, 5, 4], 15)) == 3


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_bin_packing_assigns_each_item_once_within_capacity(sizes):
    bins = packing.pack_bins(sizes, 50)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in bin_items) <= 50 for bin_items in bins)


def assert_valid_packing(pieces, rows, capacity) -> float:
    """Assert that pieces match the documents and form gapless sequences; return the padding ratio."""
    expected, sequences = [], defaultdict(list)
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 1]
        starts = range(0, len(ids), capacity)
        expected += [
            (doc_id, start, len(ids), ids[start : start + capacity]) for start in starts
        ]
    actual = [
        (p.doc_id, p.start, p.doc_tokens, unpack_token_ids(p.ids)) for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)
    for piece in pieces:
        assert piece.length == len(piece.ids) // 4
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return 1 - sum(piece.length for piece in pieces) / (capacity * len(sequences))


def test_packing_edge_case_rows_tolerates_task_retries(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS, "partition", "start", "ids")
    pieces = packing.pack_documents(docs, 1, capacity=256, pool_size=3)
    assert_valid_packing(pieces.collect(), EDGE_CASE_ROWS, 256)
    assert collect_sorted(fail_first_task_attempt(pieces)) == collect_sorted(pieces)
    assert "Exchange" not in physical_plan(pieces)
    assert packing.pack_documents(make_documents(spark, []), 1).collect() == []


def test_packing_has_low_padding_ratio(spark):
    rng = random.Random(2)
    rows = enumerate_texts(
        *(generate_text(n, int(rng.lognormvariate(3.5, 1))) for n in range(900))
    )
    pieces = packing.pack_documents(make_documents(spark, rows), 1, capacity=512)
    assert assert_valid_packing(pieces.collect(), rows, 512) < 0.03


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([0, 0.05, 0.3, 1]))
def test_packing_with_splitting_respects_padding_limit_and_preserves_tokens(
    sizes, max_padding
):
    bins = packing.pack_bins_with_splitting(sizes, 50, max_padding)
    parts = [part for bin_parts in bins for part in bin_parts]
    tokens = sorted(
        (item, start + n) for item, start, length in parts for n in range(length)
    )
    assert tokens == [(item, n) for item, size in enumerate(sizes) for n in range(size)]
    assert all(part.length > 0 for part in parts)
    assert all(sum(part.length for part in bin_parts) <= 50 for bin_parts in bins)
    padding = 50 * len(bins) - sum(sizes)
    assert padding < 50 or padding <= max_padding * 50 * len(bins)
    if sum(sizes) >= (1 - max_padding) * 50 * len(packing.pack_bins(sizes, 50)):
        assert len(parts) == len(sizes)


def test_splits_documents_just_over_half_capacity_to_limit_padding(spark):
    rows = enumerate_texts(
        *(f"{n}" + " a b" * 16 for n in range(300)), None, generate_text(1, 200)
    )
    docs = make_documents(spark, rows).coalesce(1)
    assert (
        assert_valid_packing(packing.pack_documents(docs, 1, 64).collect(), rows, 64)
        > 0.4
    )

    pieces = packing.pack_documents(
        docs, 1, 64, pool_size=151, max_padding=0.02
    ).collect()
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids) // 4,
        )
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in rows
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 64 and sum(
        sequence_lengths.values()
    ) >= 0.98 * 64 * len(sequence_lengths)


def test_assemble_sequences_concatenates_pieces_and_appends_padding(spark):
    docs = make_documents(spark, [(4, "a b c d e"), (5, None)]).coalesce(1)
    sequences = packing.assemble_sequences(
        packing.pack_documents(docs, 1, 4), 9, capacity=4
    )
    ids = reference_token_ids("a b c d e")
    assert [
        (s.doc_ids, s.offsets, unpack_token_ids(s.ids))
        for s in sorted(sequences.collect())
    ] == [
        ([4], [0], ids[:4]),
        ([4, 5], [0, 2], [ids[4], 1, 1, 9]),
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_lsb_first_and_round_trips(width):
    ids = [(1 << width) - 1, 0, *map(random.Random(width).getrandbits, [width] * 19)]
    packed = bitpacking.pack_bits(np.array(ids), width)
    expected_int = sum(value << i * width for i, value in enumerate(ids))
    assert packed == expected_int.to_bytes(3 * width, "little")
    assert bitpacking.unpack_bits(packed, width).tolist() == [*ids, 0, 0, 0]
    with pytest.raises(ValueError, match="does not fit"):
        bitpacking.pack_bits(np.array([1 << width]), width)


def test_packed_reader_reads_arbitrary_ranges():
    stream = pa.BufferOutputStream()
    writer = bitpacking.PackedWriter(stream, width=5, block_ids=8)
    writer.add(pa.array([None, 3]), np.arange(11), np.array([0, 1, 11]))
    writer.add(pa.array([4]), np.arange(11, 24), np.array([0, 13]))
    assert writer.finish() == (3, 24)
    content = stream.getvalue()
    reader = bitpacking.PackedReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.starts.tolist()) == (
        [None, 3, 4],
        [0, 1, 11, 24],
    )
    for stop in range(25):
        assert all(
            reader.ids(start, stop).tolist() == [*range(start, stop)]
            for start in range(stop + 1)
        )
    with pytest.raises(ValueError, match="not a complete file"):
        bitpacking.PackedReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_store_round_trips_edge_case_rows_in_id_order(spark, tmp_path, name):
    docs = make_documents(spark, EDGE_CASE_ROWS, "start", "file")
    token_files.write_token_store(
        docs, tmp_path, 2, tokenizer_file(name), block_ids=64, parts=4
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "tokens-000001-unfinished.bits").write_bytes(b"half a block")
    stored_rows = (
        token_files.read_token_store(spark, tmp_path).orderBy("start").collect()
    )
    expected = sort_rows(
        (doc_id, [*reference_token_ids(text, name), 2])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        sort_rows((row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    *starts, total_tokens = accumulate(
        (len(row.ids) // 4 for row in stored_rows), initial=0
    )
    assert [row.start for row in stored_rows] == starts and sum(
        r.n_tokens for r in stored_rows
    ) == total_tokens
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.bits"))
        < 2.2 * total_tokens
    )

    range_df = token_files.read_token_store(spark, tmp_path, starts[3] - 1, starts[9])
    assert range_df.orderBy("start").collect() == stored_rows[2:9]


def test_token_store_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    token_files.write_token_store(make_documents(spark, []), tmp_path, 2)
    assert token_files.read_token_store(spark, tmp_path).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_store(make_documents(spark, []), tmp_path, 2)
