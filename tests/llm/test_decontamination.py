"""Tests for benchmark decontamination. Benchmark items and their corrupted copies are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustline.llm import decontamination, edit_distance
from dustline.llm.decontamination import PieceIndex, normalise
from tests.builders import collect_tuples, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    enumerate_texts,
    physical_plan,
    generate_text,
)

QUESTION = "Which river carries the most water, and where does it reach the sea?"


def make_benchmark(spark, rows):
    return make_documents(spark, rows, "doc_id", names=("item_id", "text"))


def reference_edit_distance(pattern: str, text: str, anywhere: bool = True) -> int:
    """Compute the Levenshtein distance using the full dynamic programming table.

    Match the closest substring of ``text`` if ``anywhere`` is true, otherwise the whole text.
    """
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.text("abc", min_size=1, max_size=90), st.text("abc", min_size=1, max_size=120)
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    min_distance = reference_edit_distance(pattern, text)
    if min_distance < len(pattern):
        distance, start, end = edit_distance.find_best_match(
            pattern, text, min_distance
        )
        assert (
            distance
            == min_distance
            == reference_edit_distance(pattern, text[start:end], anywhere=False)
        )
    assert edit_distance.find_best_match(pattern, text, min_distance - 1) is None

    batch_pattern = (pattern * 64)[: 64 if len(text) % 2 else min(len(pattern), 64)]
    masks = np.array([edit_distance.build_symbol_masks(batch_pattern)], np.uint64)
    symbols = np.frombuffer(text.encode(), np.uint8) % 64
    zero = np.array([0])
    distances = edit_distance.batch_min_distances(
        masks, zero, zero + len(batch_pattern), symbols, zero, len(text)
    )
    assert distances.tolist() == [reference_edit_distance(batch_pattern, text)]


@pytest.mark.parametrize("error_rate", [0, 0.03, 0.1, 0.25])
def test_index_search_matches_brute_force(monkeypatch, error_rate):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(1)
    items = tuple(
        (item_id, generate_text(item_id, 3 + 3 * item_id)) for item_id in range(5)
    )
    texts = []
    for seed in range(150):
        item = rng.choice(items)[1]
        corrupted = apply_random_edits(
            item, max(0, int(len(item) * error_rate) + rng.randint(-1, 2)), rng
        )
        texts.append(
            generate_text(seed + 9, rng.randint(0, 2))
            + corrupted
            + generate_text(-seed, seed % 2)
        )
    results = PieceIndex(items, error_rate, 1).search(texts)
    for text, matches in zip(texts, results):
        distances = {
            item_id: reference_edit_distance(item, normalise(text)[0])
            for item_id, item in items
        }
        expected = {
            i: d for i, d in distances.items() if d <= len(items[i][1]) * error_rate
        }
        assert {item_id: distance for item_id, distance, _, _ in matches} == expected
    assert 30 < sum(map(bool, results)) < 150


def test_short_item_only_matches_entire_text():
    index = PieceIndex(((1, "What is 2+2?"), (2, "what is 2 2"), (3, "?!")), 0.125, 12)
    texts = ["", " 😀 WHAT is 2 + 2 ?", "So what is 2+2 to you?", "?!", "What is 2+2"]
    assert index.search(texts) == [
        [],
        [(1, 0, 3, 16), (2, 0, 3, 16)],
        [],
        [],
        [(1, 0, 0, 11), (2, 0, 0, 11)],
    ]


def test_matches_ignore_case_and_punctuation_and_report_spans(spark):
    noisy_question = QUESTION.upper().replace(" ", "!!\n")
    halves = [QUESTION[:34], QUESTION[34:]]
    rows = enumerate_texts(
        f"😀 é {noisy_question} end", QUESTION.replace("most", "mist"), *halves
    )
    docs = make_documents(spark, rows).coalesce(1)
    benchmark_df = make_benchmark(spark, [(7, QUESTION)])
    matches_df = decontamination.with_benchmark_matches(docs, benchmark_df)
    assert [list(map(tuple, row.matches)) for row in matches_df.collect()] == [
        [(7, 0, 4, 3 + len(noisy_question))],
        [(7, 1, 0, len(QUESTION) - 1)],
        [],
        [],
    ]


@pytest.mark.parametrize("block_characters", [80, 10_000])
def test_handles_edge_case_items_regardless_of_block_size(spark, block_characters):
    other_item = generate_text(1, 20)
    near_match = QUESTION.replace("sea", "see")
    items = [
        (1, near_match),
        *[(2, QUESTION)] * 2,
        (None, other_item),
        (4, None),
        (5, ""),
        (6, "the"),
    ]
    docs = make_documents(
        spark, [(1, f"{generate_text(2, 30_000)} {other_item} {QUESTION}")], "matches"
    )
    matches_df = decontamination.with_benchmark_matches(
        docs, make_benchmark(spark, items), block_characters=block_characters
    )
    assert collect_tuples(matches_df, "matches.item_id", "matches.distance") == [
        ([None, 2, 1], [0, 0, 1])
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, QUESTION), (None, QUESTION)], "matches", "row"
    )
    clean_df = decontamination.drop_contaminated(
        docs, make_benchmark(spark, [(1, QUESTION)])
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df) == sort_rows(
        (*row, "given", "given") for row in EDGE_CASE_ROWS
    )
    plan = physical_plan(clean_df)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "sha2" not in plan
    )


def test_handles_empty_tables(spark):
    docs = make_documents(spark, [(1, QUESTION)])
    for items in ([], [(1, None)]):
        assert (
            decontamination.drop_contaminated(
                docs, make_benchmark(spark, items)
            ).count()
            == 1
        )
    items = make_benchmark(spark, [(1, QUESTION)])
    assert (
        decontamination.drop_contaminated(make_documents(spark, []), items).collect()
        == []
    )
