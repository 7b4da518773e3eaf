"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import lookup_join
from paystrata.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in an undirected two-column edge list with the smallest node id in its component.

    Returns `node` and `component` for all nodes except the smallest in each component. The iteration count is
    logarithmic in the length of the longest chain, and the edge list never grows. Neighbours are only ever
    aggregated with `min`, so a hub costs no more than any other node.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    ).filter("high != low")
    current_edges, changed_count = checkpointer.store_and_measure(
        oriented_edges, F.count("*")
    )
    while changed_count:
        current_edges, changed_count = checkpointer.store_and_measure(
            _small_star(_large_star(current_edges)), F.count_if("moved")
        )
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, parents, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    return (
        lookup_join(edges, _min_neighbours(edges), ["high"])
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
