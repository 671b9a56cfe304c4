"""End-to-end pipeline from feed responses to the regional ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dustline.jobs.daily import LOADED, DailyCompaction
from dustline.operators.ranking import region_ranking
from dustline.schema import build_schema
from dustline.sources import feed, files
from dustline.sources.staging import HourlyStaging
from dustline.sources.tables import PartitionedTable
from dustline.sources.workspace import Workspace

_UNUSABLE_RESPONSES_SCHEMA = build_schema(
    feed.UNUSABLE_RESPONSES_SCHEMA, collected_date=DateType()
)


def run_ranking_pipeline(responses: DataFrame, root: str) -> DataFrame:
    """Stage, archive and load ``responses`` under ``root``; return the loaded table's ranking.

    Staging is keyed by hour, so only the latest collection in each hour is kept. A rerun with the
    same or additional hours overwrites only those hours and recompacts their days.
    Staged files are retained because the last day may be incomplete.
    """
    spark = responses.sparkSession
    staging = HourlyStaging(spark, files.join(root, "staging"))
    quarantine = PartitionedTable(
        spark,
        files.join(root, "unusable"),
        _UNUSABLE_RESPONSES_SCHEMA,
        "collected_date",
    )
    with Workspace(spark, "chain") as workspace:
        parsed = feed.materialize_parsed_responses(responses, workspace)
        staging.write_in_turn(feed.measurement_rows(parsed))
        collected_date = F.to_date("collected_at").alias("collected_date")
        unusable = feed.unusable_responses(parsed).select("*", collected_date)
        quarantine.upsert(unusable, ["response_id", "collected_at"])
        staged_days = (
            parsed.filter("usable AND item_count > 0").select(collected_date).distinct()
        )
        days = [row.collected_date for row in staged_days.collect()]

    archive_path, table_path, state_path = (
        files.join(root, name) for name in ("archive", "table", "state")
    )
    compaction = DailyCompaction(spark, staging, archive_path, table_path, state_path)
    compaction.reopen(days)
    compaction.advance(days, until=LOADED)
    return region_ranking(compaction.table.read())
