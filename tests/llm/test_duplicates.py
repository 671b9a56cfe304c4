"""Test SimHash and SpotSigs against brute-force, all-pairs Python reference implementations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dustline.llm import simhash, spotsigs
from dustline.llm.components import find_connected_components
from dustline.session import default_settings
from dustline.sources.workspace import Workspace
from tests.builders import collect_tuples, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    brute_force_component_ids,
    enumerate_texts,
    physical_plan,
    generate_text,
)


def make_near_duplicate_chain(
    seed: int, num_words: int, num_copies: int, num_edits: int
) -> list[str]:
    """Generate texts that each differ from the previous one by up to ``num_edits`` words."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    texts = []
    for _ in range(num_copies):
        for _ in range(num_edits):
            words[rng.randrange(num_words)] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def copied():
    """Return rows containing near-duplicates, with brute-force fingerprints and component IDs."""
    texts = [
        *make_near_duplicate_chain(1, 900, 25, 1),
        "ONE\x0btwo",
        "one two",
        "É b c d",
        "a b " * 40_000,
    ]
    rows = [*EDGE_CASE_ROWS, *((100 - i, text) for i, text in enumerate(texts))]
    fingerprints = [reference_simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    return (
        rows,
        fingerprints,
        brute_force_component_ids(
            ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
        ),
    )


def test_simhash_groups_match_brute_force(spark, copied):
    rows, fingerprints, components = copied
    actual = simhash.near_duplicate_groups(
        make_documents(spark, rows, "fingerprint", "row")
    ).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert sort_rows(unsigned) == sort_rows(
        zip((i for i, _ in rows), fingerprints, components)
    )
    assert len(set(components)) + 3 < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark, copied):
    rows, fingerprints, components = copied
    groups = brute_force_component_ids(
        list(range(len(rows))),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2,
    )
    representatives = {
        group: row
        for group, row, min_id in zip(groups, rows, components)
        if row[0] == min_id
    }
    deduped_df = simhash.drop_near_duplicates(
        make_documents(spark, rows, "row", "copy", "leader")
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # One shuffle for the documents and one for the group representatives' keys.
        assert physical_plan(deduped_df).count("Exchange") == 2
    assert deduped_df.columns == ["doc_id", "text", "row", "copy", "leader"]
    assert collect_sorted(deduped_df) == sort_rows(
        (*row, *["given"] * 3) for row in representatives.values()
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_hamming_edges_preserve_components_with_small_tile_and_lane_sizes(
    spark, radius
):
    rng, fingerprints = random.Random(radius), {0, 2**63, 2**64 - 1, 2**63 - 2}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fingerprint)
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(zip(signed), "fingerprint long")
    edges = set(
        map(
            frozenset,
            simhash.find_hamming_edges(
                fingerprints_df, radius, 3, lane_size=50
            ).collect(),
        )
    )
    actual = brute_force_component_ids(
        signed, lambda i, j: {signed[i], signed[j]} in edges
    )
    expected = brute_force_component_ids(
        signed, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    )
    assert actual == expected


def test_edge_count_is_bounded_for_dense_group(spark):
    edges = simhash.find_hamming_edges(
        spark.range(1 << 12).toDF("fingerprint"), radius=2
    )
    assert edges.count() < 15 << 12


def test_connected_components_of_sorted_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(200, 500)]
        + [(7000, 7000)]
    )
    with Workspace(spark, "test") as workspace:
        components = find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        stats_df = (
            components.groupBy("root")
            .agg(F.min("node"), F.max("node"), F.count("*"))
            .drop("root")
        )
        assert collect_sorted(stats_df) == [(0, 100, 101), (200, 500, 301)]


def reference_signatures(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_words = [
        (i, word) for i, word in enumerate(words) if word not in spotsigs.ANCHORS
    ]
    if len(content_words) == len(words):
        return {("", *words[i : i + 2]) for i in range(len(words))}
    signatures, next_words = set(), []
    for word in reversed(["", *words]):
        if word in spotsigs.ANCHORS or not word:
            signatures.add((word, *next_words))
        else:
            next_words = [word, *next_words[:1]]
    return signatures


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


def test_signature_combines_anchor_with_next_content_words(spark):
    texts = [
        "Rally to kick off a weeklong campaign",
        "RALLY, to kick... off a weeklong campaign | Home | Sport | Weather",
        "Rally to the kick off a weeklong campaign",
        None,
    ]
    signatures_df = spotsigs.with_signatures(
        make_documents(spark, enumerate_texts(*texts), "signatures")
    )
    base_sigs, boilerplate_sigs, extra_anchor_sigs, null_sigs = (
        set(row.signatures) for row in sorted(signatures_df.collect())
    )
    assert (
        len(base_sigs) == 3
        and boilerplate_sigs == base_sigs
        and base_sigs < extra_anchor_sigs
        and len(extra_anchor_sigs) == 4
    )
    assert null_sigs == set()


def test_similarity_equals_jaccard_unless_pruned_by_length(spark):
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        *make_near_duplicate_chain(2, 60, 4, 5),
        "ends with",
        "a",
    ]
    signatures_df = spotsigs.with_signatures(
        make_documents(spark, enumerate_texts(*texts))
    )
    signatures = dict(collect_tuples(signatures_df, "doc_id", "signatures"))
    reference_sets = [reference_signatures(text) for text in texts]
    pairs = [
        (i, j, signatures[i], signatures[j])
        for i in signatures
        for j in signatures
        if i <= j
    ]
    pairs_df = spark.createDataFrame(
        pairs, "i int, j int, a array<long>, b array<long>"
    )
    for i, j, similarity in collect_tuples(
        pairs_df, "i", "j", spotsigs.jaccard_similarity(F.col("a"), F.col("b"), 0.3)
    ):
        min_size, max_size = sorted([len(reference_sets[i]), len(reference_sets[j])])
        assert similarity == (
            0
            if min_size < 0.3 * max_size
            else jaccard(reference_sets[i], reference_sets[j])
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_spotsigs_groups_match_brute_force(spark, threshold):
    words = generate_text(3, 150).split()
    texts = [
        *make_near_duplicate_chain(4, 90, 20, 5),
        *(" ".join(words[:n]) for n in (20, 45, 90, 110, 150)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=50)]
    signature_sets = [reference_signatures(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    expected = brute_force_component_ids(
        ids, lambda i, j: jaccard(signature_sets[i], signature_sets[j]) >= threshold
    )
    groups_df = spotsigs.similar_groups(
        make_documents(spark, rows, "node", "root"), threshold
    )
    assert collect_sorted(groups_df) == sort_rows(zip(ids, expected))


def candidate_pairs(
    spark, signature_sets: list[set[int]], threshold: float
) -> set[frozenset]:
    signatures_df = spark.createDataFrame(
        enumerate(map(sorted, signature_sets)), "node long, signatures array<long>"
    )
    with Workspace(spark, "test") as workspace:
        bucket_members = workspace.store(
            spotsigs._assign_buckets(signatures_df, threshold)
        ).selectExpr("*", "node root")
        pairs_df = spotsigs._find_candidate_pairs(bucket_members, threshold)
        return set(map(frozenset, collect_tuples(pairs_df, "a", "b")))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_keeps_all_pairs_at_or_above_threshold(spark, threshold):
    rng = random.Random(5)
    signature_sets = [
        set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(200)
    ]
    scores = {
        (i, j): jaccard(signature_sets[i], signature_sets[j])
        for i in range(len(signature_sets))
        for j in range(i)
    }
    similar_pairs = {
        frozenset(pair) for pair, score in scores.items() if score >= threshold
    }
    assert threshold in scores.values() and similar_pairs <= candidate_pairs(
        spark, signature_sets, threshold
    )


def test_large_cluster_just_below_threshold_yields_no_candidates(spark):
    signature_sets = [
        {*range(88), *range(100 * n, 100 * n + 12)} for n in range(1, 300)
    ]
    assert 0.78 < jaccard(*signature_sets[:2]) < 0.8 and not candidate_pairs(
        spark, signature_sets, 0.8
    )


def test_compare_texts_scores_columns_within_each_row(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS, "signatures", "near_half")
    variants = {"half": F.expr("left(text, length(text) DIV 2)"), "none": F.lit(None)}
    scored_df = spotsigs.compare_texts(docs.withColumns(variants), list(variants), 0.01)
    actual = collect_tuples(scored_df, "text", "half", "near_half", "near_none")
    assert len(actual) == len(EDGE_CASE_ROWS) and "Exchange" not in physical_plan(
        scored_df
    )
    for text, half, *scores in actual:
        signatures = reference_signatures(text)
        assert scores == [
            jaccard(signatures, reference_signatures(half)),
            jaccard(signatures, set()),
        ]
    assert (
        spotsigs.compare_texts(make_documents(spark, []), ["text"], 0.5).collect() == []
    )


def test_signatures_need_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        spotsigs.with_signatures(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


@pytest.mark.parametrize(
    "operator",
    [
        simhash.near_duplicate_groups,
        simhash.drop_near_duplicates,
        spotsigs.similar_groups,
    ],
)
def test_empty_table_has_no_groups(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
