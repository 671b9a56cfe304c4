"""Tests for language identification, using synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dustline.llm import gru, language
from tests.builders import collect_tuples, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, enumerate_texts

# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "forward": ["abc", "def", "ghi"],
    "reverse": ["cba", "fed", "ihg"],
    "hangul": ["가", "나", "다"],
}


def generate_language_text(lang: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang in SYLLABLES
        for seed in range(30)
    ]
    duplicate_rows = [("forward", generate_language_text("forward", 0))] * 300
    return make_labelled_df(
        spark,
        [*rows, *duplicate_rows, (None, "abc"), ("digits", "123"), ("nothing", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return language.fit_language_model(examples, steps=120)


def test_backpropagation_matches_numeric_gradients():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(97, 100, (6, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = gru.PAD
    _, gradients = gru.loss_and_gradient(network, windows, labels)
    for weights, grad in zip(network, gradients):
        direction = rng.normal(size=weights.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            weights += step * direction
            losses.append(gru.loss_and_gradient(network, windows, labels)[0])
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (grad * direction).sum(), rel=1e-5
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = gru.init_network(3, 4, np.random.default_rng(1))

    def predict_middle(*symbols):
        return gru.label_probabilities(network, np.array(symbols)[:, None])[
            1, :, 0
        ].tolist()

    assert sum(predict_middle(1, 2, 3)) == pytest.approx(1)
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)
    assert predict_middle(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        predict_middle(1, 2, 3)
    )


def test_predicts_language_of_held_out_texts(spark, model):
    assert model.languages == ("forward", "hangul", "reverse")
    held_out = [
        (lang, generate_language_text(lang, seed, 3))
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = language.with_language(
        make_labelled_df(spark, held_out), model
    ).collect()
    assert all(
        row.lang == row.lang_pred and 0.8 < row.score <= 1 for row in predictions
    )


def test_long_text_is_scored_without_truncation(model):
    text = (
        generate_language_text("forward", 1, 10_000)
        + " "
        + generate_language_text("reverse", 2, 30_000)
    )
    assert model.shares(pa.array([text]))[0] == pytest.approx([0.25, 0, 0.75], abs=0.03)


def test_language_is_undetermined_only_for_rows_without_letters(spark, model):
    predictions_df = language.with_language(
        make_documents(spark, EDGE_CASE_ROWS, "score", "record"), model
    )
    assert collect_sorted(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "record"
    ) == [(doc_id, 0, "given") for doc_id in (None, 1, 2, 3, 4)]
    assert (
        predictions_df.filter(F.col("lang_pred").isin(*SYLLABLES)).count()
        == len(EDGE_CASE_ROWS) - 5
    )
    assert language.with_language(make_documents(spark, []), model).collect() == []


def test_spans_segment_mixed_text_by_language(spark, model):
    text_by_lang = {
        "hangul": f"{generate_language_text('hangul', 1)}. {generate_language_text('hangul', 2)}\n",
        "forward": f"{generate_language_text('forward', 3, 9000)}? ",
        "reverse": generate_language_text("reverse", 4),
    }
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (99, "".join(text_by_lang.values()))], "lang_spans"
    )
    results = language.with_language_spans(docs, model).collect()
    assert len(results) == len(EDGE_CASE_ROWS) + 1
    for doc_id, text, spans in results:
        segments = [(span.lang, text[span.start : span.end]) for span in spans]
        has_letters = any(map(str.isalpha, text or ""))
        assert "".join(segment for _, segment in segments) == (
            text if has_letters else ""
        )
        assert all(0.33 < span.score <= 1 for span in spans)
        assert doc_id != 99 or segments == list(text_by_lang.items())
    assert model.spans(pa.array(["", ""])).to_pylist() == [[], []]


def test_save_and_load_preserves_probabilities(spark, model, tmp_path):
    model.save(spark, tmp_path / "model.json")
    loaded = language.LanguageModel.load(spark, tmp_path / "model.json")
    texts = pa.array([generate_language_text(lang, 8) for lang in SYLLABLES])
    assert loaded.languages == model.languages
    np.testing.assert_array_equal(loaded.shares(texts), model.shares(texts))


def test_filter_drops_low_confidence_texts_and_excluded_languages(spark, model):
    monolingual_texts = [generate_language_text(lang, 7) for lang in SYLLABLES]
    docs = make_documents(
        spark,
        enumerate_texts(*monolingual_texts, " ".join(monolingual_texts), None),
        "prediction",
    )
    filtered_df = language.filter_by_language(docs, model)
    assert collect_sorted(filtered_df, "doc_id", "prediction") == [
        (n, "given") for n in range(3)
    ]
    assert collect_tuples(
        language.filter_by_language(docs, model, languages=("hangul",)), "doc_id"
    ) == [(2,)]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    examples, monkeypatch
):
    train_calls = []
    monkeypatch.setattr(
        gru, "train", lambda windows, labels, *_: train_calls.append((windows, labels))
    )
    for df in (examples, examples.repartition(7)):
        language.fit_language_model(df, max_examples=12)
    assert np.bincount(train_calls[0][1]).tolist() == [16, 16, 16]
    np.testing.assert_array_equal(train_calls[0][0], train_calls[1][0])


def test_language_is_undetermined_without_training_examples(spark):
    untrained_model = language.fit_language_model(
        make_labelled_df(spark, [(None, "abc")])
    )
    predictions_df = language.with_language(
        make_documents(spark, [(1, "abc")]), untrained_model
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert collect_tuples(
        language.with_language_spans(predictions_df, untrained_model), "lang_spans"
    ) == [([],)]
