"""Multi-source shortest paths, computed in few iterations even on long chains.

Plain breadth-first search needs one iteration per hop. This module first prunes the leaves, which reduces most of a
branching chain to runs of degree-2 nodes, then contracts those runs by pointer jumping. Only the remaining junctions
are searched, and every other node derives its route from the junctions at the ends of its contracted edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import lookup_join
from paystrata.operators.membership import semi_join
from paystrata.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_dir,
    scratch_scope,
)

_EXTENDED_ROUTE_EXPR = (
    "struct(route.distance + length AS distance, route.source AS source) AS route"
)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest source for each reachable node in an undirected two-column edge list.

    `sources` must have one column, and edges must be distinct. Returns `node`, `distance` in edges and `source`,
    breaking ties by the smallest source id.
    """
    src_col, dst_col = edges.columns
    directed_edges = materialize(
        edges.selectExpr(
            f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS (node, target)",
            "1L AS length",
        )
    )
    source_nodes = (
        sources.toDF("node")
        .distinct()
        .join(directed_edges.select("node").distinct(), "node")
    )
    leaves = _filter_nodes_by_degree(directed_edges, 1, source_nodes)
    internal_edges = materialize(
        lookup_join(
            lookup_join(directed_edges, leaves, ["node"], "left_anti"),
            leaves.toDF("target"),
            ["target"],
            "left_anti",
        )
    )
    contracted_edges = _contract_chains(internal_edges, source_nodes)
    junction_routes = _find_shortest_paths(
        contracted_edges.filter("NOT passes_through"), source_nodes
    )
    routes = materialize(
        junction_routes.unionByName(
            _shortest_routes(contracted_edges.filter("passes_through"), junction_routes)
        )
    )
    leaf_routes = _shortest_routes(
        lookup_join(directed_edges, leaves, ["node"], "left_semi"), routes
    )
    return routes.unionByName(leaf_routes).select("node", "route.*")


def _filter_nodes_by_degree(
    edges: DataFrame, degree: int, source_nodes: DataFrame
) -> DataFrame:
    """Return the non-source nodes with the given degree."""
    return (
        edges.groupBy("node")
        .count()
        .filter(F.col("count") == degree)
        .select("node")
        .join(source_nodes, "node", "left_anti")
    )


def _shortest_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    target_routes = routes.select(F.col("node").alias("target"), "route")
    candidates = lookup_join(
        edges.select("node", "target", "length"), target_routes, ["target"], "inner"
    ).selectExpr("node", _EXTENDED_ROUTE_EXPR)
    return candidates.groupBy("node").agg(F.min("route").alias("route"))


def _contract_chains(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Extend each edge across degree-2 nodes by pointer jumping until it ends at a junction.

    If no edge reaches a junction in an iteration, only cycles without a junction remain, and they reach no source.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    chain_nodes = _filter_nodes_by_degree(edges, 2, source_nodes)
    flagged_edges = lookup_join(
        edges, chain_nodes.withColumn("passes_through", F.lit(True)), ["node"]
    )
    flagged_edges = lookup_join(
        flagged_edges,
        chain_nodes.selectExpr("node AS target", "true AS moving"),
        ["target"],
    ).fillna(False)
    prev_active_count = None
    edges, active_count = checkpointer.store_and_measure(
        flagged_edges.selectExpr("*", "target AS first_step", "node AS last_step"),
        F.count_if("moving"),
    )
    while active_count and active_count != prev_active_count:
        next_edges = edges.filter("passes_through").select(
            F.col("node").alias("target"), F.struct("*").alias("next")
        )
        extended_edges = lookup_join(
            edges.filter("moving"),
            next_edges,
            ["target"],
            "inner",
            where=F.expr("next.first_step != last_step"),
        )
        endpoint_updates = {
            name: F.col("next")[name] for name in ("target", "last_step", "moving")
        }
        extended_edges = extended_edges.withColumns(
            endpoint_updates | {"length": F.expr("length + next.length")}
        ).drop("next")
        prev_active_count = active_count
        edges, active_count = checkpointer.store_and_measure(
            edges.filter("NOT moving").unionByName(extended_edges), F.count_if("moving")
        )
    return edges.filter("NOT moving")


def _find_shortest_paths(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Find the shortest `route` for each junction, propagating only the routes updated in the last iteration.

    A route no longer than the shortest updated one cannot improve, so it is settled and appended to the output. Only
    the frontier is kept as state. Scans of edges and settled junctions are filtered by the frontier, so finished or
    unreachable parts of the graph are neither shuffled nor rewritten.
    """
    spark = edges.sparkSession
    checkpointer = IterationCheckpointer(spark)
    output_dir = create_scratch_dir(spark, "routes")
    edges = materialize(edges.select("node", "target", "length"))
    frontier = source_nodes.selectExpr(
        "node", "struct(0L AS distance, node AS source) AS route", "true AS fresh"
    )
    min_updated_distance = F.min(F.when(F.col("fresh"), F.col("route.distance")))
    frontier, distance_bound = checkpointer.store_and_measure(
        frontier, min_updated_distance
    )
    while True:
        is_settled = (
            F.lit(True)
            if distance_bound is None
            else F.col("route.distance") <= distance_bound
        )
        newly_settled = frontier.filter(is_settled).drop("fresh")
        newly_settled.write.mode("append").parquet(output_dir)
        settled = spark.read.schema(newly_settled.schema).parquet(output_dir)
        if distance_bound is None:
            return settled
        with scratch_scope(spark):
            new_routes = _expand_frontier(
                edges, frontier.filter("fresh"), settled
            ).withColumn("fresh", F.lit(True))
            candidates = (
                frontier.filter(~is_settled)
                .withColumn("fresh", F.lit(False))
                .unionByName(new_routes)
            )
            best_routes = candidates.groupBy("node").agg(
                F.min(F.struct("route", "fresh")).alias("best")
            )
            frontier, distance_bound = checkpointer.store_and_measure(
                best_routes.select("node", "best.*"), min_updated_distance
            )


def _expand_frontier(
    edges: DataFrame, routes: DataFrame, settled: DataFrame
) -> DataFrame:
    """Extend `routes` by one edge and return the shortest route for each unsettled neighbour."""
    candidates = materialize(
        _shortest_routes(semi_join(edges, routes.selectExpr("node AS target")), routes)
    )
    return candidates.join(
        semi_join(settled.select("node"), candidates.select("node")),
        "node",
        "left_anti",
    )
