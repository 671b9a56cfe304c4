"""Small test corpora. All text is synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus vor del ash quin bey zu phar".split()
    stop_words = "the of and is".split()

    def generate_word() -> str:
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(stop_words) if rng.random() < 0.3 else pseudo_word

    return " ".join(generate_word() for _ in range(num_words))


# Nulls, empty and very long texts, special characters, duplicate rows, duplicate IDs and boundary IDs.
EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "?! 123"),
    (5, "Ünï 한글 😀 a\x00b <|endoftext|> it's  \n\nfine"),
    (6, generate_text(6, 30_000)),
    (7, "x" * 20_000),
    (8, generate_text(8, 40)),
    (8, generate_text(8, 40)),
    (8, generate_text(9, 40)),
    (None, generate_text(10, 40)),
    (None, None),
    (-(2**63), generate_text(11, 5)),
    (2**63 - 1, generate_text(8, 40)),
]


def make_documents(
    spark, rows: Rows, *extra_names: str, names=("doc_id", "text")
) -> DataFrame:
    """Build a DataFrame of IDs, texts and constant ``extra_names`` columns in up to three partitions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string())], names=list(names)
    )
    extra_columns = [F.lit("given").alias(name) for name in extra_names]
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_columns)


def enumerate_texts(*texts: str | None) -> Rows:
    return list(enumerate(texts))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in ascending order, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def brute_force_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum ID in each row's connected component, testing ``has_edge(i, j)`` pairwise."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return [
        min({ids[index] for index in component} - {None}, default=None)
        for component in components
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
