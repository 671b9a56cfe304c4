"""Language identification with a bidirectional recurrent network over UTF-8 bytes."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.parsing import quote_identifier
from dustline.llm import gru
from dustline.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    text_or_empty,
    unique_column_name,
    get_utf8_buffers,
    with_struct_fields,
)
from dustline.sources import files

SPANS_SCHEMA = "array<struct<start: long, end: long, lang: string, score: double>>"
UNDETERMINED = "und"
WINDOW_BYTES = 48
_WINDOWS_PER_BATCH = 768
_WINDOWS_PER_EXAMPLE = 4
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are absent if there was no training data."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        data, offsets = get_utf8_buffers(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, _, probabilities in self._labelled(data, offsets):
            np.add.at(sums, text_indices, probabilities.sum(axis=0).T.astype(float))
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive sentences with the same predicted language."""
        data, offsets = get_utf8_buffers(texts)
        boundaries = np.union1d(offsets, _find_sentence_ends(data))
        # Padding after the last text maps to the extra row and has zero probability.
        sums = np.zeros((len(boundaries), len(self.languages)))
        for _, starts, probabilities in self._labelled(data, offsets):
            positions = starts + np.arange(WINDOW_BYTES)[:, None]
            sentence_indices = np.searchsorted(boundaries, positions, "right") - 1
            np.add.at(sums, sentence_indices, probabilities.mT.astype(float))
        labels = sums[:-1].argmax(axis=1)
        max_sums = sums[:-1].max(axis=1)
        span_starts = np.flatnonzero(
            np.isin(boundaries[:-1], offsets) | (np.diff(labels, prepend=-1) != 0)
        )
        boundaries = np.append(boundaries[span_starts], offsets[-1])
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        list_offsets = np.searchsorted(boundaries, offsets)
        text_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(list_offsets))
        fields = {
            "start": char_offsets[boundaries[:-1]] - text_starts,
            "end": char_offsets[boundaries[1:]] - text_starts,
            "lang": pa.array(self.languages).take(labels[span_starts]),
            "score": (
                np.add.reduceat(max_sums, span_starts) / np.diff(boundaries)
            ).round(4),
        }
        return pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(fields).to_struct_array()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so later runs do not need labelled data."""
        weights = [param.tolist() for param in self.network or ()]
        content = json.dumps({"languages": self.languages, "weights": weights})
        files.write_bytes(spark, path, content.encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        saved = json.loads(spark.read.text(str(path)).first()[0])
        weights = [np.array(param, np.float32) for param in saved["weights"]]
        return cls(
            tuple(saved["languages"]), gru.Network(*weights) if weights else None
        )

    def _labelled(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text indices, start offsets, per-byte probabilities) for each batch of windows.

        Texts are split into consecutive windows, so text length does not affect memory or batching.
        """
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = (
            offsets[text_indices]
            + concat_ranges(np.zeros_like(counts), counts) * WINDOW_BYTES
        )
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _windows(data, starts[batch], offsets[text_indices[batch] + 1])
            yield text_indices[batch], starts[batch], gru.label_probabilities(
                self.network, windows
            )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    hidden_size: int = 8,
    steps: int = 300,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the labelled rows of ``docs`` that contain a letter.

    Training uses a few windows from each of at most ``max_examples`` texts, with an equal quota per
    language. Texts are sampled by hash, so the result is independent of row order and partitioning,
    and duplicates count once. Increase ``hidden_size`` and ``steps`` for many languages.
    """
    label = F.col(quote_identifier(label_col)).cast("string")
    text = F.make_valid_utf8(text_or_empty(text_col))
    labelled_df = docs.select(label.alias("label"), text.alias("text")).filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER)
    )
    examples = sorted(_sample_training_examples(labelled_df, max_examples))
    if not examples:
        return LanguageModel((), None)
    languages, labels = np.unique([label for label, _ in examples], return_inverse=True)
    data, offsets = get_utf8_buffers(
        pa.array([window for _, window in examples], pa.binary())
    )
    network = gru.train(
        _windows(data, offsets[:-1], offsets[1:]), labels, hidden_size, steps
    )
    return LanguageModel(tuple(languages.tolist()), network)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its probability, ``score``, to ``docs``.

    Predictions use the full text and no other column; ties are broken alphabetically. Null texts
    and texts without letters get ``und`` with score 0, as does every text if the model had no
    training examples. Does not shuffle.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, model, text_or_empty(text_col))
    )


def with_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``lang_spans`` column that segments each text by language.

    Per-byte predictions are pooled by sentence or line, and adjacent segments in the same language
    are merged. Each span has ``start`` and ``end`` offsets in code points, a ``lang`` and that
    language's mean probability, ``score``. The spans cover the whole text. Texts that
    ``with_language`` leaves undetermined have no spans. Does not shuffle.
    """
    if not model.network:
        return docs.withColumn("lang_spans", F.array().cast(SPANS_SCHEMA))
    spans = apply_text_udf(
        docs.sparkSession,
        model.spans,
        _blank_if_no_letters(text_or_empty(text_col)),
        SPANS_SCHEMA,
    )
    return docs.withColumn("lang_spans", spans)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Matching rows are returned unchanged.
    """
    pred_col = unique_column_name(docs, "prediction")
    scored_df = docs.withColumn(
        pred_col, _predict_language(docs.sparkSession, model, text_or_empty(text_col))
    )
    allowed = [code for code in languages or model.languages if code != UNDETERMINED]
    is_match = F.col(pred_col)["lang_pred"].isin(allowed) & (
        F.col(pred_col)["score"] >= min_score
    )
    return scored_df.filter(is_match).drop(pred_col)


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), 1 + len(model.languages)))
        if model.network:
            probabilities[:, 1:] = model.shares(texts)
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            probabilities.argmax(axis=1)
        )
        scores = pa.array(probabilities.max(axis=1).round(4))
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    return apply_text_udf(
        spark, predict, _blank_if_no_letters(text), "lang_pred string, score double"
    )


def _blank_if_no_letters(text: Column) -> Column:
    return F.when(text.rlike(_LETTER), text).otherwise("")


def _find_sentence_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets after each newline and each space that follows ".", "!" or "?"."""
    is_end = data == ord("\n")
    is_end[1:] |= (data[1:] == ord(" ")) & np.isin(data[:-1], list(b".!?"))
    return np.flatnonzero(is_end) + 1


def _sample_training_examples(
    labelled_df: DataFrame, limit: int
) -> list[tuple[str, bytes]]:
    """Sample (label, window) pairs from the distinct texts with the lowest hashes per language."""
    hashed_df = labelled_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    label_counts = (
        hashed_df.groupBy("label").agg(F.approx_count_distinct("draw")).take(limit + 1)
    )
    if len(label_counts) > limit:
        raise ValueError(f"there are more languages than the {limit} examples allowed")
    if not label_counts:
        return []
    quota = limit // len(label_counts)
    # Prefilter to about twice the quota, so the ranking shuffles a bounded number of rows.
    fractions = F.create_map(
        *(F.lit(x) for label, count in label_counts for x in (label, 2 * quota / count))
    )
    candidates_df = hashed_df.filter(
        F.col("draw") / 2.0**63 <= fractions[F.col("label")] * (1 + 8 / quota)
    )

    text_bytes = F.col("text").cast("binary")
    num_starts = F.greatest(F.length(text_bytes) - WINDOW_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.hash("draw", F.lit(n)), num_starts) + 1
        for n in range(_WINDOWS_PER_EXAMPLE)
    )
    windows = F.array(
        *(F.substring(text_bytes, start, WINDOW_BYTES) for start in starts)
    )
    sampled_df = (
        candidates_df.select("label", "draw", windows.alias("windows"))
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
    )
    rows = sampled_df.select("label", "windows").collect()
    return [
        (label, bytes(window)) for label, row_windows in rows for window in row_windows
    ]


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the byte windows at ``starts`` with shape (time, batch), padded from ``ends`` on."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(gru.PAD)
    )
