"""Test cluster readiness: efficient physical plans, data skew handling and task retries."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dustline.functions.clock import feed_now
from dustline.jobs.derived import ReadingStore
from dustline.jobs.hourly import HourlyIngest
from dustline.operators import cleaning, overview, ranking, readings, series, stations
from dustline.plans import analysis, exchange, quality
from dustline.plans import stations as station_plans
from dustline.plans.catalog import all_plans
from dustline.session import default_settings, repartition_for_parsing
from dustline.sources.tables import AppendTable, read_measurements, read_responses
from dustline.sources.workspace import (
    Workspace,
    materialize,
    released_afterwards,
    shared_folder,
)
from tests.builders import (
    at,
    fail_first_task_attempt,
    make_df,
    make_row,
    collect_tuples,
    collect_sorted,
)

QUERY_MODULES = {module.__name__ for module in (analysis, quality, station_plans)}
QUERIES = {
    name: plan for name, plan in all_plans().items() if plan.__module__ in QUERY_MODULES
}


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_python_udfs_and_non_equi_joins(spark, messy_dir, explain, name):
    plan = explain(QUERIES[name](spark, messy_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_region_trend_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, explain
):
    plan = explain(analysis.region_trend(spark, messy_dir))
    assert "EqualTo(sidoname,서울)" in plan
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "sidoname",
        "pm10value",
        "pm25value",
        "khaivalue",
        "collected_at",
    ]


def test_row_validation_codegen_stays_below_jit_method_size_limit(
    spark, messy_dir, capsys
):
    cleaning.with_failure_reasons(read_measurements(spark, messy_dir)).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_staging_check_prunes_file_text_column(spark, messy_dir, explain):
    assert "file_text" not in explain(quality.staging_day_check(spark, messy_dir))


@pytest.mark.parametrize("plan", [quality.response_audit, exchange.xml_field_extract])
def test_each_payload_is_parsed_once(spark, messy_dir, explain, plan):
    assert explain(plan(spark, messy_dir)).count("from_xml(") == 1


@pytest.mark.parametrize("newest", [feed_now(), at(60)], ids=["live", "ended"])
def test_recent_reports_prune_old_partitions(spark, tmp_path, newest):
    table = AppendTable(spark, tmp_path)
    table.append(
        make_df(
            spark,
            [make_row(pm25value=1), {**make_row(pm25value=2), "collected_at": newest}],
        )
    )
    for file in tmp_path.glob("collected_date=2025-03-30/*/*.parquet"):
        # Corrupt the file so that any query that opens it fails.
        file.write_bytes(b"not parquet")
    df = table.read()
    assert collect_tuples(overview.latest_rows(df, 1), "pm25value") == [("2",)]
    for report_df in (
        overview.latest_region_means(df),
        overview.recent_region_profile(df, "north", 1),
        ranking.region_ranking(df),
    ):
        assert collect_tuples(report_df, "avg_pm25") == [(2,)]


@pytest.mark.parametrize(
    "query",
    [
        readings.reading_revisions,
        series.rolling_24h_means,
        series.stuck_sensors,
        stations.station_network_history,
        stations.station_outages,
    ],
)
def test_hot_key_duplicates_are_aggregated_before_first_shuffle(
    spark, messy_dir, explain, query
):
    df = read_measurements(spark, messy_dir)
    num_copies = F.when(F.col("stationname") == "가", 200).otherwise(1)
    skewed_df = df.withColumn("copy", F.explode(F.sequence(F.lit(1), num_copies))).drop(
        "copy"
    )
    result_df = query(skewed_df)
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", explain(result_df), re.MULTILINE)
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")
    assert collect_sorted(result_df) == collect_sorted(query(df))


def test_writes_tolerate_task_retries(spark, messy_dir, tmp_path):
    df = read_measurements(spark, messy_dir)
    table = AppendTable(spark, tmp_path / "table")
    table.append(fail_first_task_attempt(df))
    assert collect_sorted(table.rows()) == collect_sorted(df)

    store = ReadingStore(spark, tmp_path / "readings")
    assert (
        store.merge(fail_first_task_attempt(df))
        == readings.deduplicate_readings(df).count()
    )

    job = HourlyIngest(spark, tmp_path / "staging", tmp_path / "hourly")
    job.run(fail_first_task_attempt(read_responses(spark, messy_dir)))
    assert job.table.total() == exchange.xml_field_extract(spark, messy_dir).count()


def test_materialized_df_is_broadcast_only_below_threshold(spark, explain):
    fact_df = spark.range(10**9)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        small_df, large_df = (
            materialize(spark.range(size).distinct()) for size in (10, 100_000)
        )
        assert "BroadcastHashJoin" in explain(fact_df.join(small_df, "id"))
        assert "Broadcast" not in explain(fact_df.join(large_df, "id"))


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    partitioned_df = spark.range(0, 100, 1, 50)
    assert repartition_for_parsing(partitioned_df) is partitioned_df
    assert (
        repartition_for_parsing(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == 4
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_workspace_does_not_delete_outside_its_root(spark):
    with Workspace(spark, "test") as workspace:
        workspace.store(spark.range(1))
        root = Path(workspace.path().removeprefix("file:"))
        assert root.exists()
        with pytest.raises(ValueError):
            workspace.discard("a/../..")
    assert root.parent.exists() and not root.exists()


def test_cleanup_removes_only_data_materialized_in_scope(spark, messy_dir):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_df = materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with released_afterwards():
        assert quality.collection_calendar(spark, messy_dir).count()
        assert set(shared_dir.iterdir()) > paths_before
    assert set(shared_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_query_does_not_modify_session_config(spark, messy_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    analysis.region_trend(session, messy_dir).collect()
    assert session.conf.getAll == original_conf
