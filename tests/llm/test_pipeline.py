"""Tests for the corpus pipeline and the built-in queries. The injected secret is fake."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dustline.llm import queries
from dustline.sources.tables import table_location
from dustline.sources.workspace import materialize
from tests.builders import collect_tuples, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, reference_token_ids

QUERIES = [
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.simhash_groups,
    queries.predicted_languages,
    queries.stored_token_ids,
    queries.page_articles,
    queries.document_token_counts,
    queries.secret_findings,
    queries.byte_balanced_shards,
]


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "benchmark", "pages"):
        schema = pq.read_schema(table_location(sample_dir, name))
        pq.write_table(schema.empty_table(), table_location(data_dir, name))
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_each_stage_handles_its_injected_document(spark, sample_dir):
    table = pq.read_table(table_location(sample_dir, "documents"))
    benchmark_item = pq.read_table(table_location(sample_dir, "benchmark"))["text"][
        0
    ].as_py()
    english_docs = [
        row["text"].split() for row in table.to_pylist() if row["lang"] == "en"
    ]
    words = [word for doc_words in english_docs for word in doc_words if word.isalpha()]
    clean_text, duplicate_base, contaminated_base, secret_base = (
        " ".join(words[n::40]) for n in range(4)
    )
    injected = {
        1000: clean_text,
        1001: "12 34 !!",
        1002: duplicate_base,
        1003: duplicate_base.title().replace(" ", "\n") + " again",
        1004: f"{contaminated_base} {benchmark_item[:30]}x{benchmark_item[31:]}",
        1005: f"{secret_base} password = madeup-123 {secret_base[:50]}",
    }
    rows = [
        *injected.items(),
        *((doc_id and doc_id // 2 + 500, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    extra_records = [
        {"doc_id": i, "text": text, "n_chars": text and len(text) or None}
        for i, text in rows
    ]
    input_table = pa.concat_tables(
        [table, pa.Table.from_pylist(extra_records, table.schema)]
    )
    conflicting_cols = ("prediction", "row", "matches", "blob", "length", "start")
    docs = spark.createDataFrame(input_table).withColumns(
        dict.fromkeys(conflicting_cols, F.lit("given"))
    )

    input_dtypes = docs.dtypes
    expected = dict(injected)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [1001, 1003, 1004, None]):
        docs = materialize(stage(spark, docs, sample_dir))
        if not expected.pop(dropped_id, None):
            expected[1005] = f"{secret_base} password = [REDACTED] {secret_base[:50]}"
        assert docs.dtypes == input_dtypes
        remaining = collect_sorted(
            docs.filter(F.col("doc_id").isin(*injected)), "doc_id", "text", "n_chars"
        )
        assert remaining == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]
    assert docs.filter("doc_id BETWEEN 0 AND 199").count() > 0.8 * table.num_rows
    assert collect_tuples(docs.select(*conflicting_cols).distinct()) == [
        ("given",) * len(conflicting_cols)
    ]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    expected_token_count = sum(
        len(reference_token_ids(text)) + 1 for (text,) in collect_tuples(docs, "text")
    )
    assert pieces.agg(F.sum("length")).first()[0] == expected_token_count


@pytest.mark.parametrize(
    "stage, ids",
    [
        (
            corpus_pipeline.identify_languages,
            [None, -(2**63), 5, 6, 7, 8, 8, 8, 2**63 - 1],
        ),
        (corpus_pipeline.remove_near_duplicates, [None, -(2**63), 1, 4, 5, 6, 7, 8, 8]),
        (corpus_pipeline.decontaminate, None),
        (corpus_pipeline.redact_secrets, None),
        (corpus_pipeline.pack, None),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, sample_dir, stage, ids):
    extra_cols = {
        "lang": F.when(F.col("doc_id") > 0, "en"),
        "n_chars": F.lit(None).cast("long"),
    }
    docs = make_documents(spark, EDGE_CASE_ROWS, "source").withColumns(extra_cols)
    result = stage(spark, docs, sample_dir)
    if stage is corpus_pipeline.pack:
        result = result.filter("start = 0")
    else:
        assert set(collect_tuples(result)) <= set(collect_tuples(docs))
    assert collect_sorted(result, "doc_id") == (
        list(zip(ids)) if ids else collect_sorted(docs, "doc_id")
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir)
    predictions = (
        queries.predicted_languages(spark, sample_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    is_correct = [row.lang == row.lang_pred for row in predictions if row.held_out]
    assert len(is_correct) > 30 and sum(is_correct) >= 0.95 * len(is_correct)


def test_detects_all_verbatim_benchmark_items(spark, sample_dir):
    items = pq.read_table(table_location(sample_dir, "benchmark"))["text"].to_pylist()
    docs = queries.read_corpus_table(spark, sample_dir)
    results = (
        queries.benchmark_contamination(spark, sample_dir)
        .join(docs, "doc_id")
        .collect()
    )
    expected_flags = [
        any(item.lower() in row.text.lower() for item in items) for row in results
    ]
    assert any(expected_flags) and expected_flags == [
        row.contaminated for row in results
    ]
