"""Tests that the Feistel shuffle is a bijection determined only by the seed."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import sharding
from tallyhouse.operators.joins import union_by_name
from tests.llm.support import documents, edge_case_documents, with_conflicting_columns
from tests.support.checks import get_final_plan, collect_tuples


def assert_balanced_and_contiguous(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < num_shards for row in rows)


def test_permute_is_bijective_for_each_size(spark):
    sizes = [1, 2, 3, 5, 7, 10, 17, 26, 64, 65, 101, 1025, 4999]
    permuted_df = union_by_name(
        spark.range(size, numPartitions=1).select(
            F.lit(size).alias("size"),
            sharding.permute(F.col("id"), size, 5).alias("to"),
        )
        for size in sizes
    )
    assert sorted(collect_tuples(permuted_df)) == [
        (size, index) for size in sizes for index in range(size)
    ]


def test_large_table_positions_are_distinct_and_in_range(spark):
    total = 10**12 + 39
    permuted_df = spark.range(total - 2000, total).select(
        sharding.permute(F.col("id"), total, 1)
    )
    positions = {position for (position,) in permuted_df.collect()}
    assert len(positions) == 2000
    assert 0 <= min(positions) < total / 100 and total * 0.99 < max(positions) < total


def test_shuffle_decorrelates_rows_and_depends_only_on_seed(spark):
    def collect_assignments(num_partitions, seed):
        df = spark.range(3000).repartition(num_partitions)
        return sorted(collect_tuples(sharding.assign_shards(df, 7, seed, ["id"])))

    baseline = collect_assignments(1, seed=1)
    assert baseline == collect_assignments(9, seed=1)
    assert (
        sum(
            a == b
            for a, b in zip(baseline, collect_assignments(1, seed=2), strict=True)
        )
        < 10
    )
    ids, _, slots = np.array(baseline).T
    assert abs(np.corrcoef(ids, slots)[0, 1]) < 0.06
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.06


def test_edge_case_and_duplicate_rows_get_unique_positions(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_documents() + [(1, "same")] * 50)
    )
    sharded_df = sharding.assign_shards(
        docs.withColumn("slot", F.lit("old")), 40, 1, ["doc_id"]
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 40)
    assert Counter(collect_tuples(sharded_df.drop("shard", "slot"))) == Counter(
        collect_tuples(docs)
    )
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0, 1, ["doc_id"])


def test_stored_table_is_sharded_without_shuffle_and_written_in_slot_order(
    spark, tmp_path
):
    spark.range(500, numPartitions=3).write.parquet(str(tmp_path / "rows"))
    sharded_df = sharding.assign_shards(
        spark.read.parquet(str(tmp_path / "rows")), 4, 1, None
    )
    assert "partitioning(" not in get_final_plan(sharded_df)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), file_rows=50)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(collect_tuples(written_df.select("id", "shard", "slot"))) == sorted(
        collect_tuples(sharded_df)
    )
    assert_balanced_and_contiguous(written_df.collect(), 4)
    file_positions = collect_tuples(
        written_df.select("_metadata.file_path", "_metadata.row_index", "slot")
    )
    assert sorted(file_positions) == sorted(
        file_positions, key=lambda row: (row[0], row[2])
    )
