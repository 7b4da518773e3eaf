"""Fraud measures over time, and by merchant category, channel and customer segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.logic import any_of, null_as_zero, present, fraction_where
from paystrata.functions.money import total, sum_or_zero
from paystrata.functions.times import explode_date_range, start_of_month
from paystrata.operators.joins import lookup_join
from paystrata.scratch import materialize
from paystrata.plans.star import with_date_attributes


def fraud_exposure() -> Column:
    """Return an aggregate expression for the sum of fraudulent amounts, or 0 if there are none."""
    return sum_or_zero(F.when(F.col("is_fraud"), F.col("amount"))).alias(
        "fraud_exposure"
    )


def build_fraud_measures() -> list[Column]:
    """Return aggregate expressions for transaction volume, fraud count, fraud exposure and fraud rate."""
    return [
        sum_or_zero(F.col("amount")).alias("transaction_volume"),
        F.count_if("is_fraud").alias("fraudulent_transactions"),
        fraud_exposure(),
        fraction_where(F.col("is_fraud")).alias("fraud_rate"),
    ]


def aggregate_fraud_by_segment(
    payments: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate monthly fraud by customer risk segment and account type. Unmatched payments group under null keys."""
    segments = customers.select(
        "customer_id", F.col("customer_id").alias("known_customer"), "risk_segment"
    )
    account_segments = lookup_join(
        accounts.select("account_id", "customer_id", "account_type"),
        segments,
        ["customer_id"],
    )
    return (
        lookup_join(payments, account_segments, ["account_id"])
        .groupBy(
            start_of_month("transaction_timestamp").alias("transaction_month"),
            "risk_segment",
            "account_type",
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("known_customer").alias("customer_count"),
            *build_fraud_measures(),
        )
    )


def aggregate_fraud_by_weekday(payments: DataFrame) -> DataFrame:
    """Aggregate fraud by month and weekday for every year in the data. Only null timestamps group under null keys."""
    return (
        with_date_attributes(payments, "transaction_timestamp")
        .groupBy("year", "quarter", "month", "monthname", "dayofweek")
        .agg(F.count("*").alias("transaction_count"), *build_fraud_measures())
    )


def compute_dashboard_totals(fact: DataFrame) -> DataFrame:
    """Compute fraud measures and exact distinct account counts over a cube of month, category and channel.

    `rolled_up` is the grouping ID bitmask (month 4, category 2, channel 1) that separates subtotals from null values.
    """
    dimensions = ["transaction_month", "merchant_category", "channel"]
    with_month = fact.withColumn(
        "transaction_month", start_of_month("transaction_timestamp")
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    # A cube expands each input row into eight, so pre-aggregate the input of both cubes as far as possible.
    pre_aggregated = with_month.groupBy(*dimensions).agg(
        F.count("*").alias("transaction_count"), *build_fraud_measures()
    )
    measures = pre_aggregated.cube(*dimensions).agg(
        grouping_id,
        *[
            F.sum(name).alias(name)
            for name in ("transaction_count", "fraudulent_transactions")
        ],
        *[
            total(F.col(name)).alias(name)
            for name in ("transaction_volume", "fraud_exposure")
        ],
    )
    first_occurrences = _count_first_occurrences(with_month, dimensions)
    counts_by_grouping_id = F.array(
        *[F.sum(name) for name in first_occurrences.drop(*dimensions).columns]
    )
    account_counts = first_occurrences.cube(*dimensions).agg(
        grouping_id, counts_by_grouping_id.alias("accounts")
    )
    return lookup_join(
        measures, account_counts, ["rolled_up", *dimensions], match_nulls=True
    ).selectExpr(
        "rolled_up",
        *dimensions,
        "transaction_count",
        "coalesce(accounts[rolled_up], 0) AS account_count",
        "transaction_volume",
        "fraudulent_transactions",
        "fraud_exposure",
        "fraudulent_transactions / transaction_count AS fraud_rate",
    )


def _count_first_occurrences(payments: DataFrame, dimensions: list[str]) -> DataFrame:
    """Count, per base cube cell and grouping set, the accounts whose first occurrence in a subtotal is in that cell.

    Unlike distinct counts, these counts are additive, so account rows need not be expanded into eight grouping sets.
    Every subset of the three dimensions is a prefix of one of their three rotations, and sorting by that rotation
    makes an account's rows for the same subtotal contiguous.
    """
    is_first = {}
    for offset in range(len(dimensions)):
        sort_columns = dimensions[offset:] + dimensions[:offset]
        window = Window.partitionBy("account_id").orderBy(*sort_columns)
        changed = [
            ~F.lag(name).over(window).eqNullSafe(F.col(name))
            for name in ("account_id", *sort_columns)
        ]
        for prefix_length in range(len(sort_columns) + 1):
            grouping_id = sum(
                4 >> dimensions.index(name) for name in sort_columns[prefix_length:]
            )
            is_first.setdefault(
                f"level_{grouping_id}", any_of(changed[: prefix_length + 1])
            )
    account_cells = (
        payments.filter(present("account_id"))
        .select(*dimensions, "account_id")
        .distinct()
    )
    counts = [F.count_if(name).alias(name) for name in sorted(is_first)]
    return account_cells.withColumns(is_first).groupBy(*dimensions).agg(*counts)


def compute_fraud_rate_trend(fact: DataFrame) -> DataFrame:
    """Compute the rolling 7-day fraud rate, the prior week's rate and month-to-date exposure per category and day.

    A date spine fills in days without payments, so every window has exactly one row per day.
    """
    keys = ["merchant_category", "transaction_date"]
    daily = materialize(
        fact.filter(present("transaction_timestamp"))
        .groupBy(
            "merchant_category",
            F.to_date("transaction_timestamp").alias("transaction_date"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_fraud").alias("frauds"),
            fraud_exposure(),
        )
    )
    date_bounds = daily.agg(
        F.struct(
            F.min("transaction_date").alias("first"),
            F.max("transaction_date").alias("last"),
        )
    )
    date_spine = (
        daily.select("merchant_category")
        .distinct()
        .withColumn("extent", date_bounds.scalar())
        .select(
            "merchant_category",
            explode_date_range("extent.first", "extent.last").alias("transaction_date"),
        )
    )
    category_window = Window.partitionBy("merchant_category").orderBy(
        "transaction_date"
    )
    window_7d = category_window.rowsBetween(-6, 0)
    mtd_window = Window.partitionBy(
        "merchant_category", start_of_month("transaction_date")
    ).orderBy("transaction_date")
    payment_count = null_as_zero(F.sum("payments").over(window_7d))
    fraud_count = null_as_zero(F.sum("frauds").over(window_7d))
    return (
        lookup_join(date_spine, daily, keys, match_nulls=True)
        .select(
            *keys,
            payment_count.alias("transactions_7d"),
            fraud_count.alias("fraudulent_7d"),
            "fraud_exposure",
        )
        .withColumn("fraud_rate_7d", F.try_divide("fraudulent_7d", "transactions_7d"))
        .withColumn("previous_rate_7d", F.lag("fraud_rate_7d", 7).over(category_window))
        .withColumn(
            "exposure_month_to_date",
            null_as_zero(F.sum("fraud_exposure").over(mtd_window)),
        )
        .drop("fraud_exposure")
    )
