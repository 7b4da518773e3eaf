"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

A classifier trained on a bounded sample assigns each vector to one partition and routes each query to its most
probable partitions, where distances to the original vectors are computed in double precision. Partitions and their
queries are both split into blocks, so a task holds at most one block of each, regardless of skew. Hot vectors (those
with many exact duplicates) are fully indexed, but only the duplicates whose ids can win a tie-break are searched.

Inputs have `vec_id` and `embedding` columns. Rows are ignored if the id is null, or if the embedding is null, empty or
all zeros, has a null or non-finite component, or does not have the most common dimension among the indexed vectors.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.batches import list_array_to_matrix, matrix_to_list_array
from paystrata.llm.learning import SoftmaxRegression, bounded_sample
from paystrata.llm.partitioning import fit_router
from paystrata.operators.joins import lookup_join
from paystrata.operators.ranking import top_per_group
from paystrata.scratch import materialize

_TILE_KEYS = ["partition", "row_block", "query_block"]
_QUERIES_PER_BATCH = 256
_EXAMPLES_PER_PARTITION = 10
# Below this count, duplicates are cheaper to search than to handle separately. Does not affect results.
_HOT_VECTOR_THRESHOLD = 64


@dataclass(frozen=True)
class NeighbourIndex:
    """All valid vectors with their `partition` and hot-vector flag `in_crowd`, plus the number of probes per query."""

    vectors: DataFrame
    router: SoftmaxRegression
    sizes: np.ndarray
    probes: int
    block_rows: int

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

        `score` is the distance, and ties go to the smaller id. A query never matches its own id. If the index holds
        fewer than `k` other vectors, all are returned. Results are deduplicated by id, keeping the minimum distance.
        """
        candidates_df = self._contenders(k)
        sizes = _partition_sizes(candidates_df, len(self.sizes))
        min_probes = int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1
        routes = _top_partitions(self.router, max(self.probes, min_probes))
        routed_df = materialize(self._usable(queries).withColumn("routes", routes))
        probes_df = routed_df.select(
            "vec_id", "embedding", F.explode("routes").alias("partition")
        )
        return self._rank(candidates_df, sizes, probes_df, k)

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run an exact brute-force search, block by block, with the same output schema as `search`."""
        inputs = self._contenders(k), self._usable(queries)
        candidates_df, probes_df = (
            df.withColumn("partition", F.lit(0)) for df in inputs
        )
        return self._rank(
            candidates_df, _partition_sizes(candidates_df, 1), probes_df, k
        )

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of `search` against exact search, or 1 if the queries have no true neighbours."""
        approx_df = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined_df = self.search_exactly(queries, k).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        hits, total = joined_df.agg(F.count("found"), F.count("*")).first()
        return hits / total if total else 1.0

    def _contenders(self, k: int) -> DataFrame:
        """Return the candidates, keeping the `k` + 1 smallest ids per hot vector, since one may be the query's own."""
        top_hot_df = top_per_group(
            self.vectors.filter("in_crowd"), ["embedding"], ["vec_id"], k + 1, "copy"
        )
        return (
            self.vectors.filter("NOT in_crowd")
            .unionByName(materialize(top_hot_df.drop("copy")))
            .drop("in_crowd")
        )

    def _usable(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(self.router.weights)
        )

    def _rank(
        self, vectors: DataFrame, sizes: np.ndarray, probes_df: DataFrame, k: int
    ) -> DataFrame:
        def count_blocks(row_counts: np.ndarray) -> Column:
            return F.get(
                F.lit(np.maximum(-(-row_counts // self.block_rows), 1)), "partition"
            )

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: Column,
            other_col: str,
            num_other_blocks: Column,
        ):
            block = F.pmod(F.xxhash64("vec_id", "embedding"), num_blocks).alias(
                block_col
            )
            other_block = F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                other_col
            )
            return df.select("*", block, other_block).groupBy(*_TILE_KEYS)

        def rank_tile(candidates: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_tile(candidates, queries, dim, k)

        dim = len(self.router.weights)
        row_blocks = count_blocks(sizes)
        query_blocks = count_blocks(_partition_sizes(probes_df, len(sizes)))
        tile_results_df = (
            group_by_tile(vectors, "row_block", row_blocks, "query_block", query_blocks)
            .cogroup(
                group_by_tile(
                    probes_df, "query_block", query_blocks, "row_block", row_blocks
                )
            )
            .applyInArrow(rank_tile, "query_id long, vec_id long, score double")
        )
        deduplicated_df = tile_results_df.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        return top_per_group(
            deduplicated_df, ["query_id"], ["score", "vec_id"], k, "rank"
        )


def build_index(
    vectors: DataFrame,
    num_partitions: int | None = None,
    sample_size: int = 10_000,
    target_recall: float = 0.97,
    k: int = 10,
    trial_queries: int = 200,
    block_rows: int = 4096,
) -> NeighbourIndex:
    """Learn partitions from at most `sample_size` vectors, and index every vector.

    `num_partitions` defaults to the result of `choose_partition_count`. The number of probes depends on the data, so
    it is tuned empirically: `trial_queries` vectors are searched by brute force, and the index uses the fewest probes
    that reach `target_recall` on their `k` nearest neighbours.
    """
    finite_df = _filter_valid_vectors(vectors)
    most_common_dim = (
        finite_df.groupBy(F.size("embedding").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    dim, num_rows = most_common_dim or (1, 0)
    valid_df = finite_df.filter(F.size("embedding") == dim)
    sample_table = bounded_sample(
        valid_df, ["vec_id", "embedding"], sample_size
    ).toArrow()
    sample = (
        list_array_to_matrix(sample_table["embedding"], dim).astype(np.float64)
        if len(sample_table)
        else np.ones((1, dim))
    )
    effective_partitions = min(
        num_partitions or choose_partition_count(num_rows, len(sample), block_rows),
        len(sample),
    )
    router = fit_router(sample, effective_partitions)
    indexed_df = materialize(
        _flag_hot_vectors(valid_df)
        .distinct()
        .withColumn("partition", _top_partitions(router, 1)[0])
    )
    index = NeighbourIndex(
        indexed_df,
        router,
        _partition_sizes(indexed_df, effective_partitions),
        effective_partitions,
        block_rows,
    )
    trials_df = materialize(
        bounded_sample(
            indexed_df.drop("partition"), ["vec_id", "embedding"], trial_queries, seed=1
        )
    )
    return replace(
        index, probes=_estimate_num_probes(index, trials_df, k, target_recall)
    )


def choose_partition_count(num_rows: int, sample_size: int, block_rows: int) -> int:
    """Choose one partition per block of rows, capped so that there are ten training examples per partition.

    The result is at least the square root of `sample_size`, even for a small table.
    """
    return max(
        math.isqrt(sample_size),
        min(num_rows // block_rows, sample_size // _EXAMPLES_PER_PARTITION),
    )


def _estimate_num_probes(
    index: NeighbourIndex, trials_df: DataFrame, k: int, target_recall: float
) -> int:
    routes_df = trials_df.select(
        F.col("vec_id").alias("query_id"),
        _top_partitions(index.router, index.probes).alias("routes"),
    )
    # Both broadcasts are bounded by the number of trial queries.
    ground_truth_df = index.search_exactly(trials_df, k).join(
        F.broadcast(routes_df), "query_id"
    )
    probe_rank = F.array_position("routes", F.col("partition"))
    return math.ceil(
        index.vectors.join(F.broadcast(ground_truth_df), "vec_id")
        .agg(F.percentile(probe_rank, target_recall))
        .first()[0]
        or 1
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _flag_hot_vectors(vectors: DataFrame) -> DataFrame:
    """Add `in_crowd`, which flags vectors with many exact duplicates. Counting by hash keeps shuffled rows narrow."""
    hashed_df = vectors.withColumn("digest", F.xxhash64("embedding"))
    hot_keys_df = materialize(
        hashed_df.groupBy("digest")
        .count()
        .filter(F.col("count") >= _HOT_VECTOR_THRESHOLD)
    )
    return lookup_join(hashed_df, hot_keys_df, ["digest"]).select(
        *vectors.columns, F.col("count").isNotNull().alias("in_crowd")
    )


def _partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _top_partitions(router: SoftmaxRegression, top_n: int) -> Column:
    @F.arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        logits = router.logits(list_array_to_matrix(embeddings, len(router.weights)))
        return matrix_to_list_array(
            np.argsort(-logits, axis=1, kind="stable")[:, :top_n].astype(np.int32)
        )

    return route("embedding")


def _search_tile(candidates: pa.Table, queries: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's nearest candidates within one tile.

    A matrix product shortlists candidates, with a margin for rounding error. Only the shortlist gets exact distances.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(candidates) and len(queries):
        ids = candidates["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        vectors, query_vectors = (
            list_array_to_matrix(table["embedding"], dim).astype(np.float64)
            for table in (candidates, queries)
        )
        squared_norms = (vectors**2).sum(axis=1)
        # Widen the shortlist to allow for the query's own row and for duplicate ids.
        kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
            batch = query_vectors[start : start + _QUERIES_PER_BATCH]
            reduced_distances = squared_norms - 2 * batch @ vectors.T
            margin = (
                8
                * dim
                * np.finfo(float).eps
                * (squared_norms.max() + (batch**2).sum(axis=1))
            )
            exceeds_cutoff = (
                reduced_distances
                > (np.partition(reduced_distances, kth, axis=1)[:, kth] + margin)[
                    :, None
                ]
            )
            for query_id, query, excluded in zip(
                query_ids[start:], batch, exceeds_cutoff
            ):
                shortlist = np.flatnonzero(~excluded & (ids != query_id))
                distances = np.sqrt(((vectors[shortlist] - query) ** 2).sum(axis=1))
                nearest = np.lexsort((ids[shortlist], distances))[: max(kth, k)]
                results.append(
                    (
                        np.full(len(nearest), query_id),
                        ids[shortlist[nearest]],
                        distances[nearest],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
