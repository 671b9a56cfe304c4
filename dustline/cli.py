"""The command line: one sub-command per job, to be run by hand or from any scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dustline.jobs import chain, maintenance, manual, reports, validation
from dustline.jobs.daily import DailyCompaction
from dustline.jobs.derived import DailySummary, ReadingStore
from dustline.jobs.hourly import HourlyIngest
from dustline.plans.catalog import all_plans
from dustline.schema import (
    DEFAULT_REGION,
    MANUAL_ROWS_SCHEMA,
    MEASUREMENTS_SCHEMA,
    RESPONSES_SCHEMA,
)
from dustline.session import build_session, repartition_for_parsing
from dustline.sources import feed
from dustline.sources.csv_files import read_csv
from dustline.sources.staging import BatchStaging, DayFolders
from dustline.sources.tables import open_table
from dustline.sources.workspace import released_afterwards
from dustline.streaming import ingest, means, stations
from dustline.streaming.landing import read_landing

Arguments = argparse.Namespace

_MEASUREMENT_STREAMS = {
    "hourly-trend": means.start_hourly_trend,
    "region-means": means.start_region_means,
    "dedup": stations.start_dedup,
    "station-status": stations.start_station_status,
    "band-alerts": stations.start_band_alerts,
}
_STAGING_LAYOUTS = {"day-folders": DayFolders, "hourly-job": BatchStaging}


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    bounds = {
        name: time for name in ("since", "before") if (time := getattr(args, name))
    }
    span = feed.Span(**bounds) if bounds else None
    if args.format == "xml":
        return feed.read_landed_responses(spark, args.responses, span)
    return repartition_for_parsing(
        feed.read_stored_responses(spark, args.responses, span)
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)


def _hourly(spark: SparkSession, args: Arguments) -> None:
    """Stage new feed responses as hourly CSV and append them to the measurement table."""
    HourlyIngest(spark, args.staging, args.table, args.merge_copies).run(
        _read_responses(spark, args)
    )


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Compact staged days into the archive, append them to the daily table and retire them."""
    staging = _STAGING_LAYOUTS[args.layout](spark, args.staging)
    job = DailyCompaction(spark, staging, args.archive, args.table, args.state)
    if args.reopen:
        job.reopen(args.days or staging.csv_days())
    job.run(args.days)


def _manual(spark: SparkSession, args: Arguments) -> None:
    """Export five fields of every response as spreadsheet CSV and load that CSV."""
    manual.run_manual_ingest(_read_responses(spark, args), args.export, args.table)


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a five-column CSV snapshot to a measurement table, padded and stamped."""
    manual.append_snapshot(
        read_csv(spark, args.csv, MANUAL_ROWS_SCHEMA), args.table, args.collected_at
    )


def _merge_readings(spark: SparkSession, args: Arguments) -> None:
    """Merge a table of measurements into a stored table of unique readings."""
    ReadingStore(spark, args.readings).merge(open_table(spark, args.table))


def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Fold a table of new measurements into the stored summary per day and region."""
    DailySummary(spark, args.summary).fold(open_table(spark, args.table), args.batch)


def _chain(spark: SparkSession, args: Arguments) -> None:
    """Take responses through staging, archive and table to the regional ranking."""
    _write_or_show(
        chain.run_ranking_pipeline(_read_responses(spark, args), args.root), args
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Split a measurement table into accepted rows and a quarantine."""
    validation.validate_rows(open_table(spark, args.table), args.output)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a script of SQL reports, by default the six standing ones, and save each result."""
    script = (
        args.script.read_text("utf-8") if args.script else reports.STANDARD_REPORTS_SQL
    )
    reports.run_sql_script(spark, script, args.table, args.output, args.region)


def _tidy(spark: SparkSession, args: Arguments) -> None:
    """Merge the small files of a dated table's finished days and drop their repeated rows."""
    maintenance.compact_table(spark, args.table, args.first_unfinished)


def _charts(spark: SparkSession, args: Arguments) -> None:
    """Save the data of the bar chart, the trend lines and the heatmap."""
    reports.save_chart_data(spark, args.table, args.output, args.as_of)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over a table, seen as measurements (raw) and measurements_typed (parsed)."""
    reports.register_temp_views(open_table(spark, args.table), "measurements")
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(all_plans()[args.name](spark, args.data), args)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming analysis over a folder in which measurements land as Parquet."""
    rows = read_landing(spark, args.landing, MEASUREMENTS_SCHEMA)
    start = _MEASUREMENT_STREAMS[args.name]
    start(rows, args.output, args.checkpoint, args.every).awaitTermination()


def _stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Append feed responses to a measurement table as they land, each exactly once."""
    if args.format == "xml":
        responses = feed.stream_landed_responses(spark, args.responses)
    else:
        responses = read_landing(spark, args.responses, RESPONSES_SCHEMA)
    locations = args.table, args.set_aside, args.checkpoint
    ingest.start_ingest(responses, *locations, args.every).awaitTermination()


def _stream_compaction(spark: SparkSession, args: Arguments) -> None:
    """Keep a daily archive compacted as CSV files land in day folders."""
    staged = DayFolders(spark, args.staging).stream()
    ingest.start_compaction(
        staged, args.archive, args.checkpoint, args.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands. Each sets ``run``, a function of session and arguments."""
    parser = argparse.ArgumentParser(prog="dustline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    feed_input = argparse.ArgumentParser(add_help=False)
    feed_input.add_argument("--responses", required=True, metavar="LOCATION")
    feed_input.add_argument("--format", choices=("parquet", "xml"), default="parquet")
    feed_span = argparse.ArgumentParser(add_help=False, parents=[feed_input])
    feed_span.add_argument(
        "--since", type=datetime.fromisoformat, help="first collection time"
    )
    feed_span.add_argument(
        "--before", type=datetime.fromisoformat, help="end of the span"
    )
    result_output = argparse.ArgumentParser(add_help=False)
    result_output.add_argument(
        "--output", metavar="LOCATION", help="save the result as Parquet"
    )
    result_output.add_argument(
        "--show", type=int, default=40, help="rows to print otherwise"
    )
    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument("--checkpoint", required=True, metavar="LOCATION")
    streaming.add_argument(
        "--every", help="such as '5 minutes'; by default catch up and stop"
    )

    def command(
        run: Callable, *locations: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        summary = run.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(f"--{location}", required=True, metavar="LOCATION")
        return added

    hourly = command(_hourly, "staging", "table", parents=[feed_span])
    hourly.add_argument(
        "--merge-copies", action="store_true", help="load equal answers once"
    )

    daily = command(_daily, "staging", "archive", "table", "state")
    daily.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: catch up"
    )
    daily.add_argument("--layout", choices=_STAGING_LAYOUTS, default="day-folders")
    daily.add_argument(
        "--reopen", action="store_true", help="compact finished days again"
    )

    command(_manual, "export", "table", parents=[feed_span])
    command(_append, "csv", "table").add_argument(
        "--collected-at", type=datetime.fromisoformat, help="by default now, UTC+9"
    )
    command(_merge_readings, "table", "readings")
    command(_summarise, "table", "summary").add_argument(
        "--batch",
        required=True,
        help="a name for these rows; a batch is folded in only once",
    )
    command(_chain, "root", parents=[feed_span, result_output])
    command(_validate, "table", "output")
    command(_tidy, "table").add_argument(
        "--first-unfinished", type=date.fromisoformat, help="by default today, UTC+9"
    )
    report = command(_report, "table", "output")
    report.add_argument("--region", default=DEFAULT_REGION)
    report.add_argument(
        "--script", type=Path, help="a file like jobs/standing_reports.sql"
    )
    command(_charts, "table", "output").add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="end of the look-backs; by default now, UTC+9",
    )
    command(_sql, "table", parents=[result_output]).add_argument("statement")
    command(_query, "data", parents=[result_output]).add_argument(
        "name", choices=all_plans(), metavar="name", help="one of: %(choices)s"
    )

    command(_stream, "landing", "output", parents=[streaming]).add_argument(
        "name", choices=_MEASUREMENT_STREAMS
    )
    command(_stream_ingest, "table", "set-aside", parents=[feed_input, streaming])
    command(_stream_compaction, "staging", "archive", parents=[streaming])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one sub-command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dustline").setLevel(logging.INFO)
    with released_afterwards():
        args.run(build_session(args.master), args)
