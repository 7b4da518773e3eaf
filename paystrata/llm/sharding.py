"""Sharding on a consistent-hash ring with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

A row is assigned to the shard of the next virtual node clockwise from its key. If that shard is full, it overflows to
the following node. All rows in an arc between two nodes share a probe sequence, so overflow is computed from per-arc
counts alone, and each row's assignment is then derived from its rank on the ring.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.batches import lengths_to_offsets
from paystrata.llm.columns import unique_column_name, with_struct_fields
from paystrata.scratch import materialize

# `monotonically_increasing_id` stores the per-partition row index in this many low bits, and the partition id above.
_ROW_BITS = 33


@dataclass(frozen=True)
class ConsistentHashRing:
    """A hash ring with `shards` * `virtual_nodes` nodes. Adding a shard does not move existing nodes.

    Shard capacity is 1 + `slack` times the mean row count, rounded up. With zero slack, shard sizes differ by at most
    one. More slack reduces overflow, so fewer rows are reassigned when rows or shards are added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node and a slack of 0 or more"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and shard ids of all virtual nodes in clockwise order."""
        names = [
            f"{shard}/{node}".encode()
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        ]
        positions = np.array(
            [xxhash.xxh64_intdigest(name) for name in names], np.uint64
        ).view(np.int64)
        order = np.argsort(positions, kind="stable")
        return positions[order], order // self.virtual_nodes

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's capacity for a total of `n_rows` rows."""
        if self.slack:
            return [math.ceil(n_rows * (1 + self.slack) / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def place(self, arc_counts: np.ndarray) -> np.ndarray:
        """Convert the row counts before each node, and after the last, into runs of (first rank, shard, first slot).

        All rows probe their primary node before any probes its second, so overflow never displaces another row.
        """
        node_shards = self.nodes()[1].tolist()
        arc_ends = np.cumsum(arc_counts).tolist()
        capacities = self.capacities(arc_ends[-1])
        loads = [0] * self.shards
        runs = []
        unassigned = {
            arc: n_rows for arc, n_rows in enumerate(arc_counts.tolist()) if n_rows
        }
        for hops in count():
            if not unassigned:
                return np.array(sorted(runs), np.int64).reshape(-1, 3)
            for arc, n_rows in unassigned.items():
                shard = node_shards[(arc + hops) % len(node_shards)]
                if n_assigned := min(n_rows, capacities[shard] - loads[shard]):
                    runs.append((arc_ends[arc] - n_rows, shard, loads[shard]))
                    loads[shard] += n_assigned
                    unassigned[arc] -= n_assigned
            unassigned = {arc: n_rows for arc, n_rows in unassigned.items() if n_rows}


def assign_shards(
    docs: DataFrame, ring: ConsistentHashRing, key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot` (a contiguous zero-based index within the shard), replacing columns with those names.

    Only the `key` column is required, and null is a valid key. Rows with equal keys are ordered by a hash of all
    columns and overflow like any other rows, so a hot key skews neither a shard nor a task. The result is independent
    of input order and partitioning.
    """
    position_col, hash_col, tiebreaker_col, row_id_col = (
        unique_column_name(docs, prefix)
        for prefix in ("position", "content", "tie", "number")
    )
    sort_keys = {
        position_col: F.xxhash64(key),
        hash_col: _row_hash(docs),
        tiebreaker_col: F.monotonically_increasing_id(),
    }
    # Range partition boundaries are sampled, so materialize to keep row ids stable across both uses.
    sorted_docs = materialize(
        docs.withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(row_id_col, F.monotonically_increasing_id())
        .drop(hash_col, tiebreaker_col),
        compression="zstd",
    )
    node_positions = ring.nodes()[0]

    @F.arrow_udf("long")
    def find_arc(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_positions, positions.to_numpy()))

    # Partitions and arcs are both contiguous ranges of the ring, so this collects fewer than partitions + arcs rows.
    counts = (
        sorted_docs.groupBy(F.shiftright(row_id_col, _ROW_BITS), find_arc(position_col))
        .count()
        .collect()
    )
    partitions, arcs, row_counts = np.array(counts, np.int64).reshape(-1, 3).T
    partition_offsets = lengths_to_offsets(
        np.bincount(partitions, row_counts).astype(np.int64)
    )
    first_ranks, shards, first_slots = ring.place(
        np.bincount(arcs, row_counts, len(node_positions) + 1).astype(np.int64)
    ).T

    @F.arrow_udf("struct<shard: int, slot: long>")
    def find_assignment(row_ids: pa.Array) -> pa.Array:
        partition_ids, row_indices = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
        ranks = partition_offsets[partition_ids] + row_indices
        run = np.searchsorted(first_ranks, ranks, side="right") - 1
        assignments = [
            shards[run].astype(np.int32),
            first_slots[run] + ranks - first_ranks[run],
        ]
        return pa.StructArray.from_arrays(assignments, ["shard", "slot"])

    return with_struct_fields(sorted_docs, find_assignment(row_id_col)).drop(
        position_col, row_id_col
    )


def write_shards(
    docs: DataFrame, ring: ConsistentHashRing, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write the output of `assign_shards` to a new Parquet directory partitioned by shard, and read it back.

    Each task writes its own range of the ring, which avoids shuffling the texts again.
    """
    assigned = assign_shards(docs, ring, key)
    assigned.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so rows that contain one are cast to string first."""
    row = F.struct("*")
    return F.xxhash64(row.cast("string") if "map<" in df.schema.simpleString() else row)
