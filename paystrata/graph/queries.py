"""Graph queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.graph.communities import rank_communities
from paystrata.graph.fraud_network import find_k_core, find_fraud_rings
from paystrata.graph.identity import (
    hops_to_sources,
    find_identity_clusters,
    find_repeat_fraud_customers,
)
from paystrata.graph.propagation import propagate_risk
from paystrata.plans.star import StarSchema


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records by shared email or phone to detect duplicate and synthetic identities."""
    return find_identity_clusters(StarSchema.over(spark, data_dir).customers())


def customer_hops_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-contact hops from each customer to the nearest customer with at least three frauds."""
    star = StarSchema.over(spark, data_dir)
    return hops_to_sources(
        star.customers(), find_repeat_fraud_customers(star.payments(), star.accounts())
    )


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate fraud rings: connected components of accounts and merchants linked by repeated fraud."""
    return find_fraud_rings(StarSchema.over(spark, data_dir).payments())


def fraud_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts and merchants in the k-core of the fraud graph, which excludes incidental fraud."""
    return find_k_core(StarSchema.over(spark, data_dir).payments())


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account and merchant by propagating risk from known fraud through the payment graph."""
    return propagate_risk(StarSchema.over(spark, data_dir).payments())


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every account and merchant to a community, and rank the communities by fraud rate."""
    return rank_communities(StarSchema.over(spark, data_dir).sifted().payments())
