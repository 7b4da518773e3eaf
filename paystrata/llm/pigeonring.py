"""Exact search for 64-bit fingerprints within a Hamming distance, by the pigeonring principle (Qin and Xiao, 2018).

Arrange the bits as a ring of m segments. If two fingerprints differ in at most d bits, some segment starts a chain
whose first l segments differ in at most l * d / m bits, for every l. While that budget is below 1 the segments
must be equal, so they serve as a bucket key. The rest of the chain prunes candidate pairs before full verification.

Oversized buckets are never searched directly. They are split recursively, by applying the same principle to the
ring of bits outside their key, until every bucket is within the size limit. Splitting loses no matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.batches import (
    offsets_to_parent_indices,
    slice_by_weight,
    flatten_list_array,
)
from paystrata.operators.joins import lookup_join
from paystrata.operators.stacking import union_all
from paystrata.scratch import materialize

_MEMBERS_PER_BATCH = 1 << 14


class Chain(NamedTuple):
    """One rotation of a ring: the mask of the bits that must be equal, and the masks of all its prefixes."""

    equal: int
    prefixes: list[int]


def build_chains(fixed_mask: int, max_distance: int) -> list[Chain]:
    """Build one chain per starting segment, over the ring of bits outside `fixed_mask`.

    With 2d + 1 segments, the first two of each chain have a zero budget, which gives long keys from few chains.
    """
    budgets = prefix_budgets(max_distance)
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    num_segments = len(budgets)
    segments = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // num_segments : len(free_bits)
                * (i + 1)
                // num_segments
            ]
        )
        for i in range(num_segments)
    ]
    rotations = [
        list(accumulate(segments[start:] + segments[:start]))
        for start in range(num_segments)
    ]
    return [
        Chain(fixed_mask | prefixes[budgets.count(0) - 1], prefixes)
        for prefixes in rotations
    ]


def prefix_budgets(max_distance: int) -> list[int]:
    """Return the maximum number of differing bits for each chain prefix, from one segment up to the whole ring."""
    num_segments = 2 * max_distance + 1
    return [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return edges between `node` ids so that any two distinct `fingerprint` values within `max_distance` are connected.

    Each task reduces its matching pairs to a spanning forest, so it emits fewer edges than it reads fingerprints.
    `bucket_size` limits the comparisons per fingerprint in a bucket, and does not affect the connected components.
    """
    if not 0 <= max_distance < 32 or bucket_size < 4**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 31, and bucket_size at least 4 to that power"
        )
    pending_df, parent_masks, edge_dfs = (
        nodes.select("fingerprint", "node", F.lit(0).alias("chain")),
        [0],
        [],
    )
    while True:
        level = [
            chain
            for fixed_mask in parent_masks
            for chain in build_chains(fixed_mask, max_distance)
        ]
        entries_df = _split_buckets(pending_df, level, len(level) // len(parent_masks))
        sizes_df = materialize(
            entries_df.groupBy("chain", "key").count().filter("count > 1")
        )
        candidates_df = lookup_join(entries_df, sizes_df, ["chain", "key"], "inner")
        is_last_level = sizes_df.filter(F.col("count") > bucket_size).isEmpty()
        candidates_df = candidates_df if is_last_level else materialize(candidates_df)
        buckets_df = (
            candidates_df.filter(F.col("count") <= bucket_size)
            .groupBy("chain", "key")
            .agg(
                F.collect_list(
                    F.struct("fingerprint", F.col("node").cast("long").alias("node"))
                ).alias("members")
            )
        )
        search = partial(_search_buckets, level=level, max_distance=max_distance)
        edge_dfs.append(buckets_df.mapInArrow(search, "node long, other long"))
        if is_last_level:
            return union_all(edge_dfs)
        pending_df, parent_masks = candidates_df.filter(F.col("count") > bucket_size), [
            chain.equal for chain in level
        ]


def _split_buckets(
    members_df: DataFrame, level: list[Chain], fan_out: int
) -> DataFrame:
    """Replicate each bucket member into one sub-bucket per chain over the bucket's free bits."""
    masks = F.lit(np.array([chain.equal for chain in level], np.uint64).view(np.int64))
    first_chain = F.col("chain") * fan_out
    exploded_df = members_df.select(
        "fingerprint",
        "node",
        F.explode(F.sequence(first_chain, first_chain + fan_out - 1)).alias("chain"),
    )
    return exploded_df.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.get(masks, "chain"))
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], level: list[Chain], max_distance: int
) -> Iterator[pa.RecordBatch]:
    prefixes = np.array([chain.prefixes for chain in level], np.uint64)
    for batch in batches:
        for chunk in slice_by_weight(
            np.diff(flatten_list_array(batch["members"])[0]), _MEMBERS_PER_BATCH
        ):
            offsets, members = flatten_list_array(batch["members"][chunk])
            bucket_indices = offsets_to_parent_indices(offsets)
            nodes = members.field("node").to_numpy()
            fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
            masks = prefixes[batch["chain"][chunk].to_numpy()[bucket_indices]]
            left, right = _find_close_pairs(
                fingerprints, offsets[1:][bucket_indices], masks, max_distance
            )
            yield pa.record_batch(
                list(_to_star_edges(nodes[left], nodes[right])), ["node", "other"]
            )


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_ends: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the index pairs within each bucket that pass the prefix filters and the full Hamming distance check."""
    prefix_filters = [
        (prefix_index, budget)
        for prefix_index, budget in enumerate(prefix_budgets(max_distance)[:-1])
        if budget
    ]
    indices = np.arange(len(fingerprints))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not len(indices):
            return np.concatenate(pairs, axis=1)
        left = indices
        diff_bits = fingerprints[indices] ^ fingerprints[indices + offset]
        for prefix_index, budget in prefix_filters:
            within_budget = (
                np.bitwise_count(diff_bits & masks[left, prefix_index]) <= budget
            )
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(np.stack([left, left + offset]))


def _to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one edge from each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
