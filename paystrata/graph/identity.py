"""Identity graph of customers who share an email address or phone number.

Customers are linked through their contacts rather than pairwise, so a phone number shared by a million customers
produces only a million rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.graph.components import connected_components
from paystrata.graph.distances import find_nearest_sources
from paystrata.graph.nodes import node, node_id
from paystrata.operators.joins import lookup_join
from paystrata.scratch import materialize


def find_shared_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per cleaned customer and shared `contact`, with the smallest customer id for that contact."""
    email = F.when(F.col("email").contains("@"), node("email", "email"))
    phone = F.when(F.col("phone") != "", node("phone", "phone"))
    contacts = customers.select(
        "customer_id", F.explode(F.array(email, phone)).alias("contact")
    ).filter(present("customer_id", "contact"))
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("least_holder"), F.count("*").alias("holders")
    )
    return lookup_join(
        contacts, contact_stats.filter("holders > 1"), ["contact"], "inner"
    ).drop("holders")


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers transitively by shared contacts, returning each with its cluster's smallest id and size."""
    components = connected_components(
        find_shared_contacts(customers).select("customer_id", "least_holder")
    )
    members = components.toDF("customer_id", "cluster_id")
    sizes = members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    clustered = (
        _non_null_customer_ids(customers)
        .join(members, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    return lookup_join(clustered, sizes, ["cluster_id"]).fillna(1, ["cluster_size"])


def find_repeat_fraud_customers(
    payments: DataFrame, accounts: DataFrame, min_frauds: int = 3
) -> DataFrame:
    """Return the `customer_id`s with at least `min_frauds` fraudulent payments across their accounts."""
    fraud_counts = payments.filter("is_fraud").groupBy("account_id").count()
    return (
        fraud_counts.join(accounts.filter(present("customer_id")), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("count").alias("frauds"))
        .filter(F.col("frauds") >= min_frauds)
        .select("customer_id")
    )


def hops_to_sources(customers: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each customer's nearest source and hop count, or nulls if none is reachable. Ties go to the smallest id."""
    customer_node = node("customer", "customer_id")
    sources = materialize(sources.select(customer_node.alias("node")))
    routes = find_nearest_sources(
        find_shared_contacts(customers).select(
            customer_node.alias("customer"), "contact"
        ),
        sources,
    )
    is_source = F.col("is_source")
    # One hop spans two edges: customer -> contact -> customer.
    return (
        _non_null_customer_ids(customers)
        .withColumn("node", customer_node)
        .join(routes, "node", "left")
        .join(sources.withColumn("is_source", F.lit(True)), "node", "left")
        .select(
            "customer_id",
            F.when(is_source, 0)
            .otherwise(F.expr("distance div 2"))
            .cast("int")
            .alias("hops"),
            F.when(is_source, F.col("customer_id"))
            .otherwise(node_id("source"))
            .alias("nearest_source_id"),
        )
    )


def _non_null_customer_ids(customers: DataFrame) -> DataFrame:
    return customers.filter(present("customer_id")).select("customer_id")
