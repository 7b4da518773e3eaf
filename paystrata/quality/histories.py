"""Reconciliation of two SCD Type 2 account tables built from the same snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystrata.operators.stacking import union_with_label


def find_version_mismatches(
    histories: Mapping[str, DataFrame], raw_df: DataFrame
) -> DataFrame:
    """Return one row per snapshot and account where two named histories differ in type or status as of that snapshot.

    Each history contributes `<name>_type`, `<name>_status` and `<name>_since`, the ingestion time of its version. An
    account has at most one version per history and snapshot, which bounds the size of its window partition.
    """
    state = F.struct(
        F.col("account_type").alias("type"),
        "status",
        F.col("ingested_at").alias("since"),
    )
    versions_df = union_with_label(histories, "history").select(
        "account_id", "ingested_at", "history", state.alias("state")
    )
    account_window = Window.partitionBy("account_id").orderBy("ingested_at")
    current_states = {
        name: F.last(F.when(F.col("history") == name, F.col("state")), True).over(
            account_window
        )
        for name in histories
    }
    left_state, right_state = (F.col(name).dropFields("since") for name in histories)
    snapshot_times = raw_df.agg(F.collect_set("ingested_at")).scalar()
    snapshots_in_range = F.filter(
        "snapshots",
        lambda ts: (ts >= F.col("ingested_at"))
        & (F.isnull("until") | (ts < F.col("until"))),
    )
    return (
        versions_df.withColumns(
            current_states | {"until": F.lead("ingested_at").over(account_window)}
        )
        .filter(~left_state.eqNullSafe(right_state))
        .withColumn("snapshots", snapshot_times)
        .select(
            F.explode(snapshots_in_range).alias("snapshot_at"),
            "account_id",
            *[
                F.col(name)[field].alias(f"{name}_{field}")
                for name in histories
                for field in ("type", "status", "since")
            ],
        )
    )
