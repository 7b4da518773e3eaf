"""Score a payment stream with an online fraud model trained on all labels received so far.

The features are binary signals, so payment and fraud counts per signal combination are sufficient statistics.
Refitting from these counts is exact and cheap, and allows a corrected label to retract the previous one.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.entities import LINEAGE_FIELDS, TRANSACTIONS
from paystrata.functions.logic import null_as_false, present
from paystrata.functions.text import normalize_text
from paystrata.models.features import payment_flags
from paystrata.models.signal_weights import BASE, fit_log_odds
from paystrata.operators.dedupe import latest
from paystrata.operators.joins import broadcast_if_fits, lookup_join
from paystrata.plans.star import (
    STAGED_TRANSACTIONS,
    select_merchant_attributes,
    with_merchant_attributes,
)
from paystrata.risk.scoring import DEFAULT_RULE
from paystrata.sources.table import Partitioning, Table
from paystrata.sources.warehouse import GOLD, Warehouse
from paystrata.streaming.batches import Batch, process_available_batches

_RAW_FIELDS = TRANSACTIONS.fields | LINEAGE_FIELDS
_WEIGHT_FIELDS = {"model_version": "bigint", "term": "string", "log_odds": "double"}
_LEDGER_FIELDS = {"account_id": "string", "frauds": "bigint", "model_version": "bigint"}
_VERSION_PARTITIONING = Partitioning.by_number("model_version")
_LARGE_AMOUNT_THRESHOLD = 250

# The manually configured risk rule is the prior, so the model matches it until labels arrive.
_PRIOR_LOG_ODDS = {
    term: math.log(odds)
    for term, odds in {BASE: DEFAULT_RULE.base_rate, **DEFAULT_RULE.factors}.items()
}


def get_weights_table(warehouse: Warehouse) -> Table:
    """Return the table of weights by model version. Version n is trained on the first n batches and scores the next."""
    table = warehouse.table(GOLD, "live_model_weights", _VERSION_PARTITIONING)
    return table.create_if_absent(_WEIGHT_FIELDS)


def maintain_learning_scores(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str, merchants: DataFrame
) -> Table:
    """Score each batch with the current model, then train on its labels and save the next model version.

    The table holds the latest record for each payment, with the signals, `fraud_probability` and `model_version`
    from its first arrival. This prevents a payment's own label from leaking into its score.
    """
    signals = _build_signal_columns()
    prediction_fields = dict.fromkeys(signals, "boolean") | {
        "fraud_probability": "double",
        "model_version": "bigint",
    }
    scores_table = warehouse.table(
        GOLD, "live_fraud_scores", Partitioning.by_day("timestamp")
    )
    scores_table.create_if_absent(_RAW_FIELDS | prediction_fields)
    # Track each batch's change in fraud count per account to avoid a full scan of the scores table.
    ledger_table = warehouse.table(
        GOLD, "live_account_frauds", _VERSION_PARTITIONING
    ).create_if_absent(_LEDGER_FIELDS)
    attributes_df = broadcast_if_fits(select_merchant_attributes(merchants))

    def process_batch(batch: Batch) -> None:
        existing_df, conflicts_df, new_df = batch.set_against(
            scores_table, TRANSACTIONS.key
        )
        latest_df = latest(
            existing_df.select(*_RAW_FIELDS).unionByName(conflicts_df),
            [TRANSACTIONS.key],
        )
        previous_scores_df = existing_df.select(TRANSACTIONS.key, *prediction_fields)
        latest_df = batch.store(
            "winners",
            lookup_join(
                latest_df, previous_scores_df, [TRANSACTIONS.key], match_nulls=True
            ),
        )
        is_scored = present("model_version")
        unscored_df = (
            latest_df.filter(~is_scored).select(*_RAW_FIELDS).unionByName(new_df)
        )
        ledger_df = ledger_table.read().filter(F.col("model_version") <= batch.number)
        fraud_accounts_df = (
            ledger_df.groupBy("account_id")
            .agg((F.sum("frauds") > 0).alias("had_fraud"))
            .filter("had_fraud")
        )
        scored_df = (
            with_merchant_attributes(
                lookup_join(
                    unscored_df, broadcast_if_fits(fraud_accounts_df), ["account_id"]
                ),
                attributes_df,
            )
            .transform(_stage_transactions)
            .withColumns(signals)
            .withColumn(
                "fraud_probability",
                _predict_probability(warehouse, batch.number, list(signals)),
            )
            .withColumn("model_version", F.lit(batch.number).cast("long"))
            .select("delivered.*", *prediction_fields)
        )
        changes_df = batch.revise(
            scores_table,
            [TRANSACTIONS.key],
            existing_df,
            latest_df.filter(is_scored),
            scored_df,
        )
        fraud_deltas_df = (
            changes_df.filter("is_fraud")
            .groupBy("account_id")
            .agg(F.sum("sign").alias("frauds"))
        )
        ledger_table.overwrite_partitions(
            fraud_deltas_df.withColumn(
                "model_version", F.lit(batch.number + 1).cast("long")
            )
        )
        _update_model(batch, warehouse, changes_df, list(signals))

    process_available_batches(stream, checkpoint, process_batch)
    return scores_table


def _build_signal_columns() -> dict[str, Column]:
    return payment_flags() | {
        "large_amount": null_as_false(F.col("amount") >= _LARGE_AMOUNT_THRESHOLD),
        "account_had_fraud": null_as_false(F.col("had_fraud")),
    }


def _stage_transactions(rows: DataFrame) -> DataFrame:
    """Conform rows to the fact table schema, preserving each raw record in a `delivered` struct."""
    with_raw_df = rows.withColumn("delivered", F.struct(*_RAW_FIELDS))
    return with_raw_df.withColumn(
        "channel", normalize_text("channel")
    ).withColumnsRenamed(STAGED_TRANSACTIONS.renamed)


def _predict_probability(
    warehouse: Warehouse, version: int, signals: list[str]
) -> Column:
    weights = dict(
        get_weights_table(warehouse)
        .read([version])
        .select("term", "log_odds")
        .collect()
    )
    weights = weights or fit_log_odds([], signals, _PRIOR_LOG_ODDS)
    log_odds = sum(
        (F.col(name).cast("int") * weights[name] for name in signals), weights[BASE]
    )
    return 1 / (1 + F.exp(-log_odds))


def _update_model(
    batch: Batch, warehouse: Warehouse, changes_df: DataFrame, signals: list[str]
) -> None:
    """Apply the batch's changes to the current model's training counts, then fit the next model version."""
    counts_table = warehouse.table(GOLD, "live_model_evidence", _VERSION_PARTITIONING)
    labelled_df = changes_df.filter(present("is_fraud"))
    counts_df = labelled_df.selectExpr(
        *signals, "sign AS payments", "int(is_fraud) * sign AS frauds"
    )
    if counts_table.exists():
        counts_df = counts_df.unionByName(
            counts_table.read([batch.number]).drop("model_version")
        )
    next_version = F.lit(batch.number + 1).cast("long").alias("model_version")
    counts_table.overwrite_partitions(
        counts_df.groupBy(next_version, *signals).agg(
            F.sum("payments").alias("payments"), F.sum("frauds").alias("frauds")
        )
    )
    weights = fit_log_odds(
        sorted(counts_table.read([batch.number + 1]).collect()),
        signals,
        _PRIOR_LOG_ODDS,
    )
    weight_cols = F.explode(
        F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    ).alias("term", "log_odds")
    get_weights_table(warehouse).overwrite_partitions(
        batch.spark.range(1).select(next_version, weight_cols)
    )
