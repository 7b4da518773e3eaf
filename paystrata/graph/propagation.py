"""Propagate risk from known fraud through the payment graph using personalised PageRank.

The graph is bipartite and only accounts have a prior, so scores alternate between accounts and merchants and each
iteration needs the edges in one direction only. The state tracks two values: `wave`, the current term of the
PageRank power series, and `echoes`, the sum of the terms from two, four, six, etc. iterations earlier. A node's
final score is the last term plus `1 - damping` times the sum of all earlier terms.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_zero
from paystrata.graph.nodes import (
    unpack_node_key,
    aggregate_by_node,
    node_type,
    build_payment_edges,
)
from paystrata.operators.joins import lookup_join
from paystrata.scratch import IterationCheckpointer, materialize

# Iterations within one query plan reuse the edge shuffles, but longer chains make planning too slow.
_ITERATIONS_PER_PLAN = 7


def propagate_risk(
    payments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score every account and merchant by its association with known fraud. Scores sum to 1 if there is any fraud.

    An account's prior is its share of all fraud. In each iteration, every node distributes its score to its neighbours,
    weighted by payment count. Its new score is `damping` times the incoming total plus `1 - damping` times its prior.
    """
    edges = materialize(build_payment_edges(payments))
    # Numeric ids join and shuffle faster than strings. Materialize so that the generated ids are stable.
    nodes = materialize(
        aggregate_by_node(edges).withColumn("number", F.monotonically_increasing_id())
    )
    to_merchants, to_accounts = _build_transition_edges(edges, nodes, damping)
    total_frauds = edges.agg(F.sum("frauds")).first()[0]
    priors = nodes.filter(
        (node_type("node") == "account") & (F.col("frauds") > 0)
    ).select("number", (F.col("frauds") / total_frauds).alias("prior"))

    checkpointer = IterationCheckpointer(payments.sparkSession)
    state = priors.selectExpr("number", "prior AS wave", "0D AS echoes")
    prev_state = state.limit(0)
    for step in range(iterations):
        prev_state = (
            checkpointer.store(state)
            if (iterations - step) % _ITERATIONS_PER_PLAN == 1
            else state
        )
        messages = lookup_join(
            to_accounts if step % 2 else to_merchants, prev_state, ["number"], "inner"
        ).selectExpr(
            "neighbour AS number", "wave * share AS wave", "echoes * share AS echoes"
        )
        if step % 2:
            messages = messages.unionByName(
                priors.selectExpr("number", "0D AS wave", "prior AS echoes")
            )
        state = messages.groupBy("number").agg(
            F.sum("wave").alias("wave"), F.sum("echoes").alias("echoes")
        )

    current_term = F.col("wave")
    earlier_terms = F.col("echoes")
    reset_prob = 1 - damping
    scores = state.select(
        "number", (current_term + reset_prob * earlier_terms).alias("score")
    ).unionByName(
        prev_state.select(
            "number", (reset_prob * (current_term + earlier_terms)).alias("score")
        )
    )
    return nodes.join(scores, "number", "left").select(
        *unpack_node_key(), null_as_zero("score").alias("score")
    )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return account-to-merchant and merchant-to-account edges, with the damped transition probability as `share`."""
    for side in ("account", "merchant"):
        edges = lookup_join(
            edges, nodes.select(F.col("node").alias(side), "number", "degree"), [side]
        )
        endpoint_columns = {
            side: F.col("number"),
            f"{side}_share": damping * F.col("payments") / F.col("degree"),
        }
        edges = edges.withColumns(endpoint_columns).drop("number", "degree")
    edges = materialize(edges)
    return (
        edges.selectExpr(
            "account AS number", "merchant AS neighbour", "account_share AS share"
        ),
        edges.selectExpr(
            "merchant AS number", "account AS neighbour", "merchant_share AS share"
        ),
    )
