"""Node keys of the form `<type>:<id>`, which prevent collisions between accounts and merchants with the same id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present


def node(type_name: str, id_column: str) -> Column:
    """Build a node key. Keys of the same type sort by id, and accounts sort before merchants."""
    return F.concat(F.lit(f"{type_name}:"), id_column)


def node_type(key: str) -> Column:
    """Extract the type from a node key."""
    return F.substring_index(key, ":", 1)


def node_id(key: str) -> Column:
    """Extract the id from a node key."""
    return F.substr(key, F.instr(key, ":") + 1)


def unpack_node_key(key: str = "node") -> list[Column]:
    """Split a node key into `node_type` and `node_id` columns."""
    return [node_type(key).alias("node_type"), node_id(key).alias("node_id")]


def build_payment_edges(payments: DataFrame) -> DataFrame:
    """Aggregate payments into one edge per `account` and `merchant` pair, with `payments` and `frauds` counts."""
    return (
        payments.filter(present("account_id", "merchant_id"))
        .groupBy(
            node("account", "account_id").alias("account"),
            node("merchant", "merchant_id").alias("merchant"),
        )
        .agg(F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds"))
    )


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, as `node` and `neighbour` columns."""
    endpoints = F.expr(
        "stack(2, account, merchant, merchant, account) AS (node, neighbour)"
    )
    return edges.select("*", endpoints).drop("account", "merchant")


def aggregate_by_node(edges: DataFrame) -> DataFrame:
    """Return each `node` with its payment-weighted `degree` and total `frauds`."""
    return (
        to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(F.sum("payments").alias("degree"), F.sum("frauds").alias("frauds"))
    )
