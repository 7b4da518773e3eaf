"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.neighbours import build_index, choose_partition_count
from paystrata.llm.partitioning import refine_balanced_partition, build_knn_graph
from tests.comparison import assert_rows_equal


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


def make_clustered_vectors(size, num_clusters=20):
    rng = np.random.default_rng(1)
    return rng.normal(size=(num_clusters, 16))[
        np.arange(size) % num_clusters
    ] * 5 + rng.normal(size=(size, 16))


def test_recall_and_distances_on_stored_embeddings(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{medium_data}/embeddings.parquet").to_pylist()
    }
    ground_truth = {
        (query_id, i)
        for query_id, _, i, _ in brute_force_knn(
            vectors, [i for i in vectors if i % 100 == 0]
        )
    }
    rows = queries.nearest_neighbours(spark, medium_data).collect()
    assert len(rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score
        == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
        for row in rows
    )


def test_partitioning_reduces_edge_cut_and_stays_balanced():
    graph = build_knn_graph(make_clustered_vectors(600, 6), 10)
    initial_labels = np.random.default_rng(2).permutation(600) % 6
    labels = refine_balanced_partition(graph, initial_labels, 6)
    assert (labels[graph] != labels[:, None]).mean() < (
        initial_labels[graph] != initial_labels[:, None]
    ).mean() / 2
    assert 90 <= np.bincount(labels).min() and np.bincount(labels).max() <= 111


def test_partition_count_scales_with_row_count_up_to_sample_limit():
    assert [
        choose_partition_count(row_count, 10_000, 1000)
        for row_count in (10_000, 400_000, 10**9)
    ] == [100, 400, 1000]


def test_many_small_partitions_preserve_recall(spark):
    df = table(spark, list(enumerate(make_clustered_vectors(3000).tolist())))
    index = build_index(df, sample_size=900, block_rows=40, trial_queries=80)
    assert len(index.sizes) == 75 and index.recall(df.filter("vec_id % 50 = 3")) >= 0.9


def test_clustered_search_needs_few_probes_and_finds_unsampled_rows(spark):
    vectors = dict(enumerate(make_clustered_vectors(3000).tolist()))
    df = table(spark, list(vectors.items()))
    index = build_index(df, sample_size=900, block_rows=100)
    query_df = df.filter("vec_id % 20 = 3")
    assert index.sizes.sum() == 3000 and index.probes <= len(index.sizes) // 4
    assert index.recall(query_df) >= 0.9
    assert_rows_equal(
        index.search_exactly(query_df), brute_force_knn(vectors, range(3, 3000, 20))
    )


def test_ties_between_large_magnitude_duplicates_break_by_lowest_id(spark):
    vectors = {i: [1e8, 1e8 + (i % 3) * 1e-4] for i in range(300)}
    df = table(spark, list(vectors.items()))
    assert_rows_equal(
        build_index(df, block_rows=64).search(df.filter("vec_id < 4")),
        brute_force_knn(vectors, range(4)),
    )


def test_duplicate_vectors_are_all_indexed_but_only_lowest_ids_are_searched(spark):
    vectors = dict(enumerate(make_clustered_vectors(900).tolist())) | dict.fromkeys(
        range(0, 900, 3), [0.5] * 16
    )
    df = table(spark, list(vectors.items()))
    index = build_index(df, block_rows=200, trial_queries=20)
    assert index.sizes.sum() == 900 and index._contenders(k=25).count() == 600 + 26
    result = index.search_exactly(df.filter("vec_id % 75 < 2"), k=25)
    assert_rows_equal(
        result, brute_force_knn(vectors, [i for i in vectors if i % 75 < 2], k=25)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {i: [float(i), 1.0] for i in range(6)}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            (1, valid_vectors[1]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    df = df.withColumns({"partition": F.lit("mine"), "score": F.lit(0)})
    assert_rows_equal(
        build_index(df).search(df), brute_force_knn(valid_vectors, valid_vectors)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    assert build_index(table(spark, rows)).search(table(spark, rows)).isEmpty()
