"""Community detection on the account-merchant graph using bipartite modularity (Barber, Phys. Rev. E 2007).

Modularity is the fraction of payments within communities minus the fraction expected by chance. With the merchants'
communities fixed, each account's best community is independent of the other accounts', and vice versa. All nodes on
one side can therefore be reassigned in parallel without lowering modularity, and a hub merchant does not collapse
the graph into a single community.

Iterations operate on integer node ids and adjacency lists, and no node table is collected on a single machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.graph.nodes import (
    unpack_node_key,
    aggregate_by_node,
    node_type,
    build_payment_edges,
)
from paystrata.operators.joins import lookup_join
from paystrata.operators.running import with_row_number
from paystrata.operators.stacking import union_all
from paystrata.scratch import IterationCheckpointer, materialize, scratch_scope

# Convergence tolerance: smaller changes in modularity are floating-point rounding error.
_EPSILON = 1e-12
# The z-score for a 95% confidence interval.
_Z_95 = 1.96
# To limit skew, a node with more payments than this has its edges split across several rows and tasks.
_PAYMENTS_PER_PART = 4096


def rank_communities(payments: DataFrame) -> DataFrame:
    """Return one row per account or merchant, with its community's size, fraud rate and `fraud_rank`.

    Payments count towards the paying account's community. Communities are ranked by `assured_fraud_rate`, the Wilson
    lower bound of the fraud rate, so that a few frauds do not rank a tiny community first. Iteration continues until
    modularity converges, and every community contains both accounts and merchants.
    """
    edges = materialize(build_payment_edges(payments))
    nodes = materialize(
        with_row_number(materialize(aggregate_by_node(edges)), [], ["node"], "number")
    )
    members = _shuffle_join(
        nodes,
        _assign_communities(edges, nodes).withColumnRenamed("node", "number"),
        ["number"],
        "inner",
    )
    is_account = node_type("node") == "account"
    communities = (
        members.groupBy("community")
        .agg(
            F.min("node").alias("community_id"),
            F.count_if(is_account).alias("community_accounts"),
            F.count_if(~is_account).alias("community_merchants"),
            F.sum(F.when(is_account, F.col("degree")).otherwise(0)).alias(
                "transaction_count"
            ),
            F.sum(F.when(is_account, F.col("frauds")).otherwise(0)).alias(
                "fraudulent_transactions"
            ),
        )
        .withColumn(
            "fraud_rate", F.try_divide("fraudulent_transactions", "transaction_count")
        )
        .withColumn(
            "assured_fraud_rate",
            _wilson_lower_bound(F.col("fraud_rate"), F.col("transaction_count")),
        )
    )
    order_by = [
        F.desc("assured_fraud_rate"),
        F.desc("fraudulent_transactions"),
        "community_id",
    ]
    ranked = with_row_number(communities, [], order_by, "fraud_rank")
    return _shuffle_join(members, ranked, ["community"]).select(
        *unpack_node_key(), *ranked.drop("community").columns
    )


def _wilson_lower_bound(rate: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, in a quotient form that is exactly 0 for a rate of 0."""
    adjustment = _Z_95**2 / (2 * trials)
    return rate**2 / (
        rate + adjustment + F.sqrt(2 * adjustment * rate * (1 - rate) + adjustment**2)
    )


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` with a sort-merge hint to prevent broadcasting.

    Checkpointed labels compress so well that Spark would otherwise collect and broadcast them on every iteration.
    """
    return lookup_join(left, right.hint("merge"), keys, how)


def _build_adjacency_lists(
    edges: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the account and merchant adjacency lists: neighbour ids, payment counts and degrees per `node`."""
    for side in ("account", "merchant"):
        endpoints = nodes.selectExpr(
            f"node AS {side}", "number", f"degree AS {side}_degree"
        )
        edges = (
            _shuffle_join(edges, endpoints, [side])
            .drop(side, "frauds")
            .withColumnRenamed("number", side)
        )
    edges = materialize(edges)

    def collect_neighbours(src_col: str, dst_col: str) -> DataFrame:
        edge = F.struct(
            F.col(dst_col).alias("neighbour"),
            "payments",
            F.col(f"{dst_col}_degree").alias("degree"),
        )
        salt = F.pmod(
            F.xxhash64(dst_col), F.ceil(F.col(f"{src_col}_degree") / _PAYMENTS_PER_PART)
        )
        adjacency = edges.groupBy(F.col(src_col).alias("node"), salt).agg(
            F.sort_array(F.collect_list(edge)).alias("links")
        )
        return materialize(
            adjacency.select(
                "node", "links.neighbour", "links.payments", "links.degree"
            )
        )

    return collect_neighbours("account", "merchant"), collect_neighbours(
        "merchant", "account"
    )


def _propagate_labels(adjacency: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per edge: the destination `node`, its `degree`, the `payments` and the source node's labels."""
    edges = F.inline(F.arrays_zip("neighbour", "payments", "degree")).alias(
        "node", "payments", "degree"
    )
    return _shuffle_join(adjacency, labels, ["node"]).select(
        edges, *labels.drop("node").columns
    )


def _assign_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each integer `node` id with its `community`. Every merchant starts in its own community."""
    total_payments = edges.agg(F.sum("payments")).first()[0] or 1
    account_adjacency, merchant_adjacency = _build_adjacency_lists(edges, nodes)
    checkpointer = IterationCheckpointer(edges.sparkSession)
    merchants = nodes.filter(node_type("node") == "merchant")
    merchants = merchants.selectExpr("number AS node", "degree", "number AS community")
    modularity = 0.0
    while True:
        accounts = checkpointer.store(
            _best_moves(merchant_adjacency, merchants, total_payments)
        )
        moves = _best_moves(account_adjacency, accounts, total_payments)
        merchants, new_modularity = checkpointer.store_and_measure(
            moves, F.coalesce(F.sum("surplus") / total_payments, F.lit(0.0))
        )
        if new_modularity - modularity < _EPSILON:
            break
        modularity = new_modularity
        with scratch_scope(edges.sparkSession):
            merchants = checkpointer.store(
                _merge(account_adjacency, accounts, merchants, total_payments)
            )
    # A tie can leave a community without merchants. Reassign each of its accounts to a neighbouring merchant's community.
    merchant_communities = merchants.select("community").distinct()
    assignments = [
        _shuffle_join(accounts, merchant_communities, ["community"], "left_semi"),
        merchants,
    ]
    orphaned_accounts = _shuffle_join(
        accounts, merchant_communities, ["community"], "left_anti"
    ).select("node")
    if not orphaned_accounts.isEmpty():
        assignments.append(
            _shuffle_join(
                _best_moves(merchant_adjacency, merchants, total_payments),
                orphaned_accounts,
                ["node"],
                "left_semi",
            )
        )
    return materialize(union_all(assignments).select("node", "community"))


def _best_moves(
    adjacency: DataFrame, fixed_nodes: DataFrame, total_payments: int
) -> DataFrame:
    """Assign each neighbour of `fixed_nodes` to the community with the largest `surplus` over expected payments."""
    volumes = fixed_nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    labels = _shuffle_join(fixed_nodes, volumes, ["community"]).select(
        "node", "community", "volume"
    )
    surplus = (
        F.col("payments") - F.col("degree") * (F.col("volume") / total_payments)
    ).alias("surplus")
    labelled_edges = _propagate_labels(adjacency, labels)
    is_hub = F.col("degree") > _PAYMENTS_PER_PART
    # Non-hub nodes need only one shuffle. Hub edges are pre-aggregated map-side to limit skew.
    payment_sums = [
        subset.groupBy("node", "degree", "community", "volume").agg(
            F.sum("payments").alias("payments")
        )
        for subset in (
            labelled_edges.filter(~is_hub).repartition("node"),
            labelled_edges.filter(is_hub),
        )
    ]
    return (
        union_all(payment_sums)
        .groupBy("node", "degree")
        .agg(F.max(F.struct(surplus, "community")).alias("best"))
        .select("node", "degree", "best.*")
    )


def _merge(
    adjacency: DataFrame, accounts: DataFrame, merchants: DataFrame, total_payments: int
) -> DataFrame:
    """Relabel merchants to merge whole communities into larger ones, which single-node moves cannot achieve.

    A target that proposes no merge itself can absorb many communities at once, so the iteration count does not grow
    with their number. These also merge with each other, at a penalty of at most the expected payments between them.
    The best proposal per target is always accepted. Any other is accepted only if its gain exceeds that penalty
    against all competing proposals, so modularity can only increase.
    """
    proposals = materialize(
        _propose_merges(adjacency, accounts, merchants, total_payments)
    )
    proposals = _shuffle_join(
        proposals,
        proposals.selectExpr("community AS partner"),
        ["partner"],
        "left_anti",
    )
    partner_stats = proposals.groupBy("partner").agg(
        F.sum("paid").alias("all_paid"),
        F.sum("taken").alias("all_taken"),
        F.max(F.struct("gain", "community"))["community"].alias("best_bidder"),
    )
    penalty_expr = (
        f"(paid * (all_taken - taken) + taken * (all_paid - paid)) / {total_payments}"
    )
    accepted_merges = _shuffle_join(proposals, partner_stats, ["partner"]).filter(
        f"community = best_bidder OR gain > {penalty_expr}"
    )
    relabelled = _shuffle_join(merchants, accepted_merges, ["community"])
    return relabelled.select(
        "node", "degree", F.coalesce("partner", "community").alias("community")
    )


def _propose_merges(
    adjacency: DataFrame, accounts: DataFrame, merchants: DataFrame, total_payments: int
) -> DataFrame:
    """Return each `community` whose best merge `partner` is larger, with the `gain` and its payments made and received."""
    labelled_edges = _propagate_labels(
        adjacency, accounts.selectExpr("node", "community AS payer")
    )
    labelled_edges = _shuffle_join(
        labelled_edges, merchants.selectExpr("node", "community AS payee"), ["node"]
    )
    community_edges = (
        labelled_edges.filter("payer != payee")
        .groupBy(
            F.least("payer", "payee").alias("community"),
            F.greatest("payer", "payee").alias("partner"),
        )
        .agg(F.sum("payments").alias("payments"))
    )
    volumes = (
        accounts.selectExpr("community", "double(degree) AS paid", "0D AS taken")
        .unionByName(
            merchants.selectExpr("community", "0D AS paid", "double(degree) AS taken")
        )
        .groupBy("community")
        .agg(F.sum("paid").alias("paid"), F.sum("taken").alias("taken"))
    )
    community_edges = _shuffle_join(community_edges, volumes, ["community"])
    community_edges = _shuffle_join(
        community_edges,
        volumes.toDF("partner", "partner_paid", "partner_taken"),
        ["partner"],
    )
    gain = F.expr(
        f"payments - (paid * partner_taken + partner_paid * taken) / {total_payments}"
    ).alias("gain")
    is_smaller = F.expr(
        "(paid + taken, community) < (partner_paid + partner_taken, partner)"
    ).alias("is_smaller")
    bidirectional_expr = (
        "stack(2, community, paid, taken, partner, is_smaller, partner, partner_paid, partner_taken, community, "
        "NOT is_smaller) AS (community, paid, taken, partner, is_smaller)"
    )
    return (
        community_edges.select("*", gain, is_smaller)
        .filter("gain > 0")
        .selectExpr("gain", bidirectional_expr)
        .groupBy("community", "paid", "taken")
        .agg(F.max(F.struct("gain", "partner", "is_smaller")).alias("best"))
        .filter("best.is_smaller")
        .select("community", "paid", "taken", "best.gain", "best.partner")
    )
