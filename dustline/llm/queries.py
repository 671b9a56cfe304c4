"""Predefined corpus queries, ``(spark, data_dir) -> DataFrame``, with production settings.

The data directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html) as Parquet. Large values are output as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.llm import token_counts
from dustline.llm.batches import text_or_empty
from dustline.llm.decontamination import with_benchmark_matches
from dustline.llm.language import fit_language_model, with_language
from dustline.llm.main_text import with_main_text
from dustline.llm.packing import pack_documents
from dustline.llm.secret_scan import BlobLedger
from dustline.llm.sharding import assign_shards
from dustline.llm.simhash import near_duplicate_groups
from dustline.llm.token_files import read_token_store, write_token_store
from dustline.session import repartition_for_parsing
from dustline.sources.tables import table_location
from dustline.sources.workspace import Workspace

SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 1
MAX_PADDING = 0.01
STORE_END_ID = 2
TOKEN_LIMIT = 512
SHARDS = 16
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_location(data_dir, table_name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% held out from training. False for a null id."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the standard settings, returning pieces with token ids and checksums."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(
        docs, SEQUENCE_END_ID, SEQUENCE_TOKENS, max_padding=MAX_PADDING
    ).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and closest match."""
    docs = repartition_for_parsing(read_corpus_table(spark, data_dir))
    matches_df = with_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    match_count = F.size("matches")
    closest_match = F.get("matches", 0)
    return matches_df.select(
        "doc_id",
        (match_count > 0).alias("contaminated"),
        match_count.alias("n_items"),
        *(
            closest_match[field].alias(field)
            for field in ("item_id", "distance", "start", "end")
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir)).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        repartition_for_parsing(read_corpus_table(spark, data_dir))
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"))
    predictions_df = with_language(
        repartition_for_parsing(docs), fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read it back and summarize each document."""
    location = Workspace(spark, "token-store").path()
    write_token_store(read_corpus_table(spark, data_dir), location, STORE_END_ID)
    stored_df = read_token_store(spark, location)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles_df = with_main_text(
        repartition_for_parsing(read_corpus_table(spark, data_dir, "pages"))
    )
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes, tokens, and characters that fit within the token limit."""
    counts_df = token_counts.with_prefix_counts(
        repartition_for_parsing(read_corpus_table(spark, data_dir))
    )
    prefix_counts = F.col("prefix_counts")
    return counts_df.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        token_counts.total_tokens(prefix_counts).alias("n_tokens"),
        (token_counts.total_tokens(prefix_counts) > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix(prefix_counts, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets, starting from an empty ledger."""
    ledger = BlobLedger(spark, Workspace(spark, "secret-ledger").path())
    findings = F.col("findings")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return F.array_join(span_strings, ",")

    return ledger.scan(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
        format_spans(findings, "value_start").alias("value_spans"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    return assign_shards(read_corpus_table(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
