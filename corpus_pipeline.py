"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last return the columns of ``docs``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.llm.batches import unique_column_name
from dustline.llm.decontamination import drop_contaminated
from dustline.llm.language import fit_language_model, filter_by_language
from dustline.llm.queries import is_held_out, pack_for_training, read_corpus_table
from dustline.llm.secret_scan import BlobLedger
from dustline.llm.simhash import drop_near_duplicates
from dustline.session import build_session, repartition_for_parsing
from dustline.sources.workspace import Workspace, released_afterwards


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    A document does not need its own label. Texts that are null, empty or contain no letters are
    dropped. If there are no labels to train on, all documents are dropped.
    """
    model = fit_language_model(docs.filter(~is_held_out(F.col("doc_id"))))
    return filter_by_language(repartition_for_parsing(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(
        repartition_for_parsing(docs), radius=2, shingle_words=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_for_parsing(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in length. Other rows are unchanged."""
    original_length_col = unique_column_name(docs, "length")
    ledger = BlobLedger(spark, Workspace(spark, "secret-ledger").path())
    redacted = ledger.redact(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence segments with their token ids. A null text yields only EOS."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back. The
    stage's intermediate tables and the previous stage's output are deleted immediately afterwards.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        with released_afterwards():
            docs = workspace.store(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs


def main() -> None:
    """Run the pipeline on a data directory and save the packed segments as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, metavar="LOCATION")
    parser.add_argument("--output", required=True, metavar="LOCATION")
    args = parser.parse_args()
    with released_afterwards():
        run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
