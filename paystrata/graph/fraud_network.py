"""Fraud ring and k-core detection on the graph of accounts and merchants linked by fraudulent payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero
from paystrata.graph.components import connected_components
from paystrata.graph.nodes import (
    to_bidirectional_edges,
    unpack_node_key,
    node_id,
    aggregate_by_node,
    node_type,
    build_payment_edges,
)
from paystrata.operators.joins import lookup_join
from paystrata.operators.membership import semi_join
from paystrata.scratch import IterationCheckpointer, materialize


def find_fraud_rings(
    payments: DataFrame, min_frauds: int = 2, min_accounts: int = 2
) -> DataFrame:
    """Return the nodes of each fraud ring, with the ring's size and fraud count.

    A ring is a connected component of edges with at least `min_frauds` frauds, identified by its smallest account id.
    """
    edges = materialize(
        build_payment_edges(payments.filter("is_fraud")).filter(
            F.col("frauds") >= min_frauds
        )
    )
    members = (
        aggregate_by_node(edges)
        .join(connected_components(edges.select("account", "merchant")), "node", "left")
        .withColumn("ring", F.coalesce("component", "node"))
    )
    is_account = node_type("node") == "account"
    rings = members.groupBy("ring").agg(
        F.count_if(is_account).alias("ring_accounts"),
        F.count_if(~is_account).alias("ring_merchants"),
        F.sum(F.when(is_account, F.col("frauds"))).alias("ring_frauds"),
    )
    return lookup_join(
        members, rings.filter(F.col("ring_accounts") >= min_accounts), ["ring"], "inner"
    ).select(
        *unpack_node_key(),
        node_id("ring").alias("ring_id"),
        "ring_accounts",
        "ring_merchants",
        "ring_frauds"
    )


def find_k_core(payments: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the largest subgraph of the fraud graph in which every node has at least `min_degree` neighbours.

    Lower-degree nodes are pruned until none remain. Each iteration processes only the pruned nodes' edges and
    checkpoints only the remaining nodes' degrees. The edge list is compacted each time the node count halves.
    """
    edges = materialize(
        to_bidirectional_edges(build_payment_edges(payments.filter("is_fraud"))).select(
            "node", "neighbour"
        )
    )
    checkpointer = IterationCheckpointer(payments.sparkSession)
    is_low_degree = F.col("core_degree") < min_degree
    nodes = edges.groupBy("node").agg(
        F.count("*").alias("core_degree"), F.count("*").alias("full_degree")
    )
    nodes, low_degree_count = checkpointer.store_and_measure(
        nodes, F.count_if(is_low_degree)
    )
    remaining_count = count_at_compaction = nodes.count()
    while low_degree_count:
        if 2 * remaining_count <= count_at_compaction:
            edges = materialize(lookup_join(edges, nodes, ["node"], "left_semi"))
            count_at_compaction = remaining_count
        pruned_edges = semi_join(edges, nodes.filter(is_low_degree).select("node"))
        degree_decrements = pruned_edges.groupBy(
            F.col("neighbour").alias("node")
        ).count()
        remaining_nodes = nodes.filter(~is_low_degree).join(
            degree_decrements, "node", "left"
        )
        updated_nodes = remaining_nodes.withColumn(
            "core_degree", F.col("core_degree") - null_as_zero("count")
        ).drop("count")
        remaining_count -= low_degree_count
        nodes, low_degree_count = checkpointer.store_and_measure(
            updated_nodes, F.count_if(is_low_degree)
        )
    return nodes.select(*unpack_node_key(), "core_degree", "full_degree")
