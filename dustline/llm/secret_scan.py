"""Scan for secrets incrementally, using a blob ledger and only built-in Spark functions.

A blob is a text keyed by its SHA-256 hash. The ledger records the result of each rule version on
each blob, including scans with no matches. A blob is therefore scanned only by rules not yet
applied to it, however many paths and historical versions share it, and changing a rule reruns only
that rule.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.parsing import quote_identifier
from dustline.llm.batches import evaluate_once, text_or_empty, unique_column_name
from dustline.sources import files
from dustline.sources.workspace import Workspace, materialize

LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start: long, end: long, value_start: long>>"
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long>>"
)
_PAGE_SIZE = 1024


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not produce empty matches. ``group`` is the capture group of the secret value,
    which must end the match. Matches with a value shorter than ``min_length`` characters are
    dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}-{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]}"


# Common credential patterns in text and source code.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[A-Za-z0-9+/=]{16,}+)*+",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_login", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)


class BlobLedger:
    """A Parquet table of scanned (blob, rule version) pairs at ``location``.

    It stores offsets, never secret values. The table is append-only and each row is self-contained,
    so an interrupted or concurrent scan may repeat work but cannot produce incorrect results.

    If at most ``max_broadcast_blobs`` blobs need scanning, their 32-byte hashes are broadcast and
    only their texts are shuffled. Otherwise all distinct texts are shuffled, with the same result.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Sequence[Rule] = RULES,
        max_broadcast_blobs: int = 1_000_000,
    ):
        if not rules:
            raise ValueError("there must be a rule")
        self.spark = spark
        self.location = str(location)
        self.rules = tuple(dict.fromkeys(rules))
        self.max_broadcast_blobs = max_broadcast_blobs

    def entries(self) -> DataFrame:
        """Return all ledger entries, including those for earlier rule versions."""
        if files.exists(self.spark, self.location):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.location)
        null_entry = F.lit(None).cast(f"struct<{LEDGER_SCHEMA}>").alias("entry")
        return self.spark.range(0).select(null_entry).select("entry.*").limit(0)

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Update the ledger and return ``docs`` with a ``findings`` column.

        ``docs`` has one row per document, or per version of each path. A finding holds its rule's
        ``kind``, the ``start`` and ``end`` of the full match in code points, and the
        ``value_start`` of the secret. Findings are sorted by start and then by rule order. Null
        and empty texts have no findings. Texts are deduplicated before the shuffle, and adaptive
        query execution handles skew from blobs with many paths when findings are joined back.
        """
        return self._scan(docs, text_col, "findings")

    def redact(
        self, docs: DataFrame, text_col: str = "text", mask: str = "[REDACTED]"
    ) -> DataFrame:
        """Replace each secret value in ``docs`` with ``mask``, merging overlapping values.

        Texts without findings, including nulls, and all other columns are unchanged.
        """
        findings_col = unique_column_name(docs, "findings")
        text = F.col(quote_identifier(text_col))
        findings = F.col(findings_col)
        masked_text = F.when(
            F.size(findings) > 0, _mask_findings(text, findings, mask)
        ).otherwise(text)
        return (
            self._scan(docs, text_col, findings_col)
            .withColumn(text_col, masked_text)
            .drop(findings_col)
        )

    def _scan(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        text = text_or_empty(text_col)
        content_hash = F.unhex(F.sha2(text, 256))
        with Workspace(self.spark, "secret-scan") as workspace:
            blobs_df = docs.select(content_hash.alias("blob"), text.alias("text"))
            self._record(self._pending(blobs_df, workspace))
        blob_col = unique_column_name(docs, "blob")
        findings_col = unique_column_name(docs, "found")
        findings_df = materialize(self._findings()).toDF(blob_col, findings_col)
        joined_df = docs.withColumn(blob_col, content_hash).join(
            findings_df, blob_col, "left"
        )
        findings_or_empty = F.coalesce(
            F.col(findings_col), F.array().cast(FINDINGS_SCHEMA)
        )
        return joined_df.withColumn(output_col, findings_or_empty).drop(
            blob_col, findings_col
        )

    def _pending(self, blobs_df: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the distinct blobs that need scanning, with already applied rules in ``seen``."""
        if self._current().isEmpty():
            null_rules = F.lit(None).cast("array<string>")
            return blobs_df.dropDuplicates(["blob"]).withColumn("seen", null_rules)
        applied_rules_df = (
            self._current().groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        )
        hashes_df = (
            blobs_df.select("blob").distinct().join(applied_rules_df, "blob", "left")
        )
        needs_scan = F.col("seen").isNull() | (F.size("seen") < len(self.rules))
        pending_df = workspace.store(hashes_df.filter(needs_scan))
        if pending_df.count() <= self.max_broadcast_blobs:
            blobs_df = blobs_df.join(
                F.broadcast(pending_df.select("blob")), "blob", "semi"
            )
        return blobs_df.dropDuplicates(["blob"]).join(pending_df, "blob")

    def _record(self, pending_df: DataFrame) -> None:
        """Scan pending blobs with rules not yet applied and append the results to the ledger."""

        def apply_rule(rule: Rule) -> Column:
            needs_scan = ~F.coalesce(
                F.array_contains("seen", rule.version), F.lit(False)
            )
            matches = _find_rule_matches(F.col("text"), rule).alias("matches")
            return F.when(
                needs_scan, F.struct(F.lit(rule.version).alias("rule"), matches)
            )

        rule_results = F.array_compact(F.array(*map(apply_rule, self.rules)))
        scans_df = pending_df.select("blob", F.inline_outer(rule_results)).filter(
            F.col("rule").isNotNull()
        )
        # Rows are still partitioned by blob, so the running sum of offsets needs no shuffle.
        matches_df = scans_df.select(
            "blob", "rule", F.posexplode_outer("matches").alias("place", "match")
        )
        running_window = Window.partitionBy("blob", "rule").orderBy("place")
        match_length = F.col("match.whole")
        end = F.col("end")
        offsets_df = matches_df.withColumn(
            "end", F.sum(F.col("match.gap") + match_length).over(running_window)
        )
        value_start = (end - F.col("match.value")).alias("value_start")
        span = F.when(
            F.col("match.passes"),
            F.struct((end - match_length).alias("start"), end, value_start),
        )
        entries_df = offsets_df.groupBy("blob", "rule").agg(
            F.collect_list(span).alias("spans")
        )
        entries_df.write.mode("append").parquet(self.location)

    def _current(self) -> DataFrame:
        return self.entries().filter(
            F.col("rule").isin([rule.version for rule in self.rules])
        )

    def _findings(self) -> DataFrame:
        """Return the sorted findings for each blob that has at least one."""
        rule_rank = F.array_position(
            F.lit([rule.version for rule in self.rules]), F.col("rule")
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        spans_df = self._current().select(
            "blob", rule_rank.cast("int").alias("rank"), F.inline("spans")
        )

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["rank"]).alias("kind")
            return F.struct(
                kind,
                *(
                    span[field].alias(field)
                    for field in ("start", "end", "value_start")
                ),
            )

        sorted_spans = F.sort_array(
            F.collect_set(F.struct("start", "rank", "end", "value_start"))
        )
        return spans_df.groupBy("blob").agg(
            F.transform(sorted_spans, to_finding).alias("findings")
        )


def _find_rule_matches(text: Column, rule: Rule) -> Column:
    """Return the preceding gap, match and value lengths and the ``min_length`` check per match."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def measure_match(match: Column) -> Column:
        lengths = (
            F.length(match[field]).alias(field) for field in ("gap", "whole", "value")
        )
        return F.struct(
            *lengths, (F.length(match["value"]) >= rule.min_length).alias("passes")
        )

    return F.when(text.rlike(rule.pattern), F.transform(matches, measure_match))


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Redact secret values by joining the text between them with ``mask``."""
    # With starts and ends sorted independently, no value spans an end that precedes the next start.
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0).cast("array<int>")
    gap_ends = F.array_append(
        F.sort_array(findings["value_start"]).cast("array<int>"), F.length(text)
    )

    def extract_gaps(pages: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            page_indices = F.sequence(
                *((offset / _PAGE_SIZE).cast("int") for offset in (start, end))
            )
            page_text = F.array_join(
                F.transform(page_indices, lambda index: F.get(pages, index)), ""
            )
            return F.when(
                start <= end,
                F.substring(page_text, start % _PAGE_SIZE + 1, end - start),
            )

        return F.zip_with(gap_starts, gap_ends, extract_gap)

    # Seeking to a character offset in UTF-8 is a linear scan, so split long texts into pages first.
    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    return F.array_join(evaluate_once(text_pages, extract_gaps), mask)
