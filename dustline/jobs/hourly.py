"""Hourly ingestion job: stage feed responses as hourly CSV, then load the measurement table."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dustline.functions.clock import wall_clock_literal
from dustline.functions.parsing import number
from dustline.schema import RESPONSES_SCHEMA, build_schema
from dustline.sources import feed, files
from dustline.sources.staging import BEGUN, LOADED, STAGED, BatchStaging
from dustline.sources.tables import AppendTable
from dustline.sources.workspace import Workspace

log = logging.getLogger(__name__)

# One receipt per ingested response. Only unusable responses retain a payload and a failure reason.
_RECEIPTS_SCHEMA = build_schema(
    RESPONSES_SCHEMA, fingerprint=StringType(), reason=StringType()
)
_RESPONSE_KEY = ["collected_at", "response_id"]
_DEDUP_KEY = ["collected_at", "fingerprint"]


class HourlyIngest:
    """Loads each response exactly once, even across restarts.

    ``stage`` writes the responses that have no receipt yet as one *batch*; ``load`` appends staged
    batches to the table. A batch is committed only once the journal marks it as staged, and
    reloading it overwrites its own rows, so a failure at any point causes no data loss or
    duplicates. Rows are timestamped with their response's collection time, never processing time.

    Within a collection, responses are identified by id, or by payload if they have no id. With
    ``merge_copies``, identical payloads with different ids are deduplicated. Restrict the input to
    a ``feed.Span`` to keep the cost of a run constant as history grows.
    """

    def __init__(
        self, spark: SparkSession, staging: str, table: str, merge_copies: bool = False
    ):
        self.staging = BatchStaging(spark, staging)
        self.table = AppendTable(spark, table)
        self.merge_copies = merge_copies
        self.progress = self.staging.progress
        self._receipts = AppendTable(
            spark, files.join(staging, "receipts"), _RECEIPTS_SCHEMA
        )

    def run(self, responses: DataFrame) -> None:
        """Stage new responses, then load all pending batches, including those of earlier runs."""
        self.stage(responses)
        self.load()

    def stage(self, responses: DataFrame) -> str | None:
        """Stage new responses and return the batch name, or None if there are none."""
        with Workspace(responses.sparkSession, "ingest") as workspace:
            parsed_df = feed.materialize_parsed_responses(
                self._new(responses, workspace), workspace
            )
            response_count = parsed_df.count()
            if not response_count:
                return None
            batch = f"batch-{uuid.uuid4().hex}"
            self.progress.record([batch], BEGUN)
            self.staging.batch(batch).write(feed.measurement_rows(parsed_df))
            reason = F.when(~F.col("usable"), F.col("status"))
            self._receipts.append(parsed_df.withColumn("reason", reason), batch)
        self.progress.record([batch], STAGED)
        log.info("staged %d responses as %s", response_count, batch)
        return batch

    def load(self) -> None:
        """Append every batch that is staged but not yet loaded."""
        for batch in self.progress.units_at(STAGED):
            self.table.append(self.staging.batch(batch).read(), batch)
            self.progress.record([batch], LOADED)
            log.info("loaded %s into %s", batch, self.table.location)

    def receipts(self) -> DataFrame:
        """Return one receipt per ingested response. Unusable ones have a ``reason`` and payload."""
        receipts_df = self._receipts.read().filter(
            self.staging.is_whole(F.col("load_id"))
        )
        return receipts_df.select(*RESPONSES_SCHEMA.names, "reason")

    def set_aside(self) -> DataFrame:
        """Return the unusable responses, each with its failure ``reason``."""
        return self.receipts().filter("reason IS NOT NULL")

    def collection_totals(self) -> DataFrame:
        """Return the table's row count and PM2.5 control total per collection and region."""
        aggregations = F.count("*").alias("n"), F.sum(number("pm25value")).alias(
            "pm25_sum"
        )
        return self.table.read().groupBy("collected_at", "sidoname").agg(*aggregations)

    def _new(self, responses: DataFrame, workspace: Workspace) -> DataFrame:
        """Return responses without a receipt, reading only the receipt partitions for their dates.

        Ids are compared first to avoid hashing or shuffling payloads that were already ingested.
        """
        responses = responses.select(*RESPONSES_SCHEMA.names)
        if not files.exists(responses.sparkSession, self._receipts.location):
            return self._fingerprinted(responses)
        collected_at = F.col("collected_at")
        dates_df = responses.select(F.to_date(collected_at).alias("collected_date"))
        receipts_df = self._receipts.partitions_of(dates_df).filter(
            self.staging.is_whole(F.col("load_id"))
        )
        new_keys_df = workspace.store(
            responses.select(*_RESPONSE_KEY).join(
                receipts_df, _RESPONSE_KEY, "left_anti"
            )
        )
        earliest = new_keys_df.agg(F.min(collected_at)).first()[0] or datetime.max
        recent_df = responses.filter(
            (collected_at >= wall_clock_literal(earliest)) | collected_at.isNull()
        )
        new_df = self._fingerprinted(
            _null_safe_join(recent_df, new_keys_df, _RESPONSE_KEY, "left_semi")
        )
        return _null_safe_join(new_df, receipts_df, _DEDUP_KEY, "left_anti")

    def _fingerprinted(self, responses: DataFrame) -> DataFrame:
        parts = [F.sha2("payload", 256)] + (
            [] if self.merge_copies else [F.col("response_id")]
        )
        fingerprinted_df = responses.withColumn("fingerprint", F.concat_ws("/", *parts))
        return (
            fingerprinted_df.dropDuplicates(_DEDUP_KEY)
            if self.merge_copies
            else fingerprinted_df
        )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    conditions = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return left_df.join(
        right_df.select(*(F.col(key).alias(f"other_{key}") for key in keys)),
        conditions,
        how,
    )
