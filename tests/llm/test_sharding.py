import random
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dustline.llm import sharding
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    enumerate_texts,
    physical_plan,
    generate_text,
)


def collect_by_shard(sharded_df) -> dict[int, list]:
    """Collect each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_assigns_one_slot_per_edge_case_row(spark, shards):
    sharded_df = sharding.assign_shards(
        make_documents(spark, EDGE_CASE_ROWS, "run", "order", "shard"), shards
    )
    assert set(collect_by_shard(sharded_df)) <= set(range(shards))
    expected = [
        (doc_id, len((text or "").encode()) + 1, "given")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted(sharded_df, "doc_id", "size", "run") == sort_rows(expected)


def test_splits_skewed_group_and_colocates_small_groups(spark):
    small_group_texts = [generate_text(n // 2, 5) for n in range(6000)]
    docs = make_documents(
        spark,
        enumerate_texts(
            *small_group_texts,
            *[generate_text(-1, 5) + "!"] * 3000,
            generate_text(1, 20)
        ),
    )
    sharded_df = sharding.assign_shards(docs, 8)
    shards = collect_by_shard(sharded_df)
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert len(sizes) == 8 and max(sizes) < 1.01 * min(sizes)
    assignments = {
        (row.text, row.shard)
        for rows in shards.values()
        for row in rows
        if row.doc_id < 6000
    }
    assert len(assignments) == len(set(small_group_texts))
    assert collect_sorted(
        sharding.assign_shards(docs.repartition(5), 8)
    ) == collect_sorted(sharded_df)


@pytest.mark.parametrize("key", ["if(doc_id % 3 = 0, 500, doc_id)", "NULL"])
def test_splits_skewed_sort_key_by_id(spark, key):
    docs = make_documents(spark, enumerate_texts(*["abc"] * 1200)).withColumn(
        "rank", F.expr(key).cast("long")
    )
    shards = collect_by_shard(sharding.assign_shards(docs, 8, key=F.col("rank")))
    assert list(map(len, shards.values())) == [150] * 8
    sort_keys = [(row.rank, row.doc_id) for rows in shards.values() for row in rows]
    assert sort_keys == sort_rows(sort_keys)


def test_finds_optimal_splitters_for_skewed_keys_with_few_probes(spark):
    rng = random.Random(3)
    keys = sorted({-(2**63), 2**63 - 1, *range(300), *(2**n for n in range(62))})
    positions = sorted(
        {*((key, ~key) for key in keys), *((7, n**3) for n in range(-99, 200))}
    )
    sizes = [rng.randint(1, 99) for _ in positions]
    rows = [(*position, size) for position, size in zip(positions, sizes)]
    df = spark.createDataFrame(rows, "key long, tie long, size long").cache()
    cumulative_sizes = list(accumulate(sizes))
    for i, splitter in enumerate(
        sharding.find_splitters(df, 5, 0, probes=256), start=1
    ):
        assert splitter == (
            positions[splitter.rows - 1],
            splitter.rows,
            cumulative_sizes[splitter.rows - 1],
        )
        target_size = cumulative_sizes[-1] * i / 5
        assert abs(splitter.size - target_size) == min(
            abs(size - target_size) for size in cumulative_sizes
        )
    df.unpersist()


def test_sharding_by_id_shuffles_once_and_writes_in_order(spark, tmp_path):
    docs = make_documents(spark, [(doc_id, "abc") for doc_id in range(99, -1, -1)])
    sharded_df = sharding.assign_shards(docs, 2, key=F.col("doc_id"))
    plan = physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    part_files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    ids = [pq.read_table(path)["doc_id"].to_pylist() for path in part_files]
    assert ids == [[*range(50, 75)], [*range(75, 100)]]


def test_empty_table_has_no_shards(spark):
    assert sharding.assign_shards(make_documents(spark, []), 4).collect() == []
