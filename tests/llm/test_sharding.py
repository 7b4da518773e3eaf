"""Test shard assignment against a sequential consistent hashing reference."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.sharding import ConsistentHashRing, assign_shards, write_shards
from tests.comparison import assert_rows_equal
from tests.llm.texts import documents


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, slot) for s in range(num_shards) for slot in range(shard_sizes[s])
    ]


def create_sequential_docs(spark, size):
    return spark.range(size).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )


def test_stored_documents_are_sharded_evenly(spark, medium_data, stored_documents):
    result = queries.balanced_shards(spark, medium_data)
    encoded = [(row["doc_id"], row["text"].encode()) for row in stored_documents]
    assert_rows_equal(
        result.drop("shard", "slot"),
        [(i, len(text) + 1, zlib.crc32(text), "rows", None) for i, text in encoded],
    )
    assert_balanced_and_contiguous(result.collect(), 8)


@pytest.mark.parametrize(
    "ring",
    [
        ConsistentHashRing(5, virtual_nodes=3),
        ConsistentHashRing(7, virtual_nodes=2, slack=0.1),
    ],
)
def test_overflow_is_assigned_to_next_ring_node_with_capacity(
    spark, ring, as_on_a_cluster
):
    docs = create_sequential_docs(spark, 1003)
    positions, node_shards = (values.tolist() for values in ring.nodes())
    unassigned = sorted(docs.select(F.xxhash64("doc_id"), "doc_id").collect())
    remaining_capacity = ring.capacities(1003)
    expected = []
    for hops in range(len(node_shards)):
        batch, unassigned = unassigned, []
        for position, doc_id in batch:
            shard = node_shards[
                (bisect_left(positions, position) + hops) % len(node_shards)
            ]
            if remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                expected.append((doc_id, shard))
            else:
                unassigned.append((position, doc_id))
    assert_rows_equal(
        assign_shards(docs.repartition(3), ring).select("doc_id", "shard"), expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(
            assign_shards(create_sequential_docs(spark, 9000), ConsistentHashRing(n))
            .select("doc_id", "shard")
            .collect()
        )
        for n in (8, 9)
    )
    assert 1000 <= sum(before[i] != after[i] for i in before) < 1600


def test_write_preserves_hot_key_and_edge_case_rows(spark, tmp_path, as_on_a_cluster):
    rows = (
        [(7, "same")] * 300 + [(None, None)] * 100 + [(1, ""), (2, "long " * 200_000)]
    )
    docs = documents(spark, rows).withColumns(
        {"shard": F.lit("old"), "_position": F.lit(5)}
    )
    written_df = write_shards(docs, ConsistentHashRing(8), str(tmp_path / "shards"))
    assert_rows_equal(
        written_df.select("doc_id", "text", "_position"), [(*row, 5) for row in rows]
    )
    assert_balanced_and_contiguous(written_df.collect(), 8)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 8


@pytest.mark.parametrize("payload", ["array(id, 1)", "map('en', id)"])
def test_assignment_without_text_column_is_independent_of_row_order(spark, payload):
    df = spark.range(60).selectExpr("id % 3 AS doc_id", f"{payload} AS payload")
    original_rows, repartitioned_rows = (
        assign_shards(input_df, ConsistentHashRing(4))
        .selectExpr("string(payload)", "shard", "slot")
        .collect()
        for input_df in (df, df.repartition(5))
    )
    assert sorted(original_rows) == sorted(repartitioned_rows)
    assert_balanced_and_contiguous(original_rows, 4)


def test_handles_fewer_rows_than_shards_and_empty_table(spark, tmp_path):
    assert_balanced_and_contiguous(
        assign_shards(
            create_sequential_docs(spark, 3), ConsistentHashRing(8)
        ).collect(),
        8,
    )
    assert write_shards(
        documents(spark, []), ConsistentHashRing(8), str(tmp_path / "none")
    ).isEmpty()
