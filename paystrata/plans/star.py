"""The dimensional model: staging projections, dimensions and enriched transactions for the fact table."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import (
    ACCOUNT_HISTORY_FIELDS,
    ACCOUNTS,
    CUSTOMERS,
    LINEAGE_FIELDS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
)
from paystrata.functions.text import normalize_text
from paystrata.operators.dedupe import latest
from paystrata.operators.joins import broadcast_if_fits, lookup_join
from paystrata.operators.membership import rows_possibly_among
from paystrata.plans.cleaning import deduplicate_and_clean
from paystrata.sources.raw import RawTables

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2027, 1, 1)

# Maps the denormalized merchant columns to their names in the fact table.
MERCHANT_ATTRIBUTES = {
    name: f"merchant_{name}" for name in ("category", "risk_score", "is_foreign")
}

# Once recent rows reach this fraction of the raw table, building a filter on their ids shuffles more than it saves.
_LARGE_TABLE_RATIO = 0.4


@dataclass(frozen=True)
class StagingModel:
    """A projection of a silver table, with columns renamed to be unambiguous across tables."""

    entity: Entity
    columns: tuple[str, ...]
    renamed: dict[str, str]

    @property
    def view(self) -> str:
        """The name of the published view."""
        return f"stg_{self.entity.name}"

    @property
    def select_list(self) -> list[str]:
        """The projection as SQL expressions."""
        return [
            f"`{name}` AS `{self.renamed.get(name, name)}`" for name in self.columns
        ]

    def apply(self, silver_df: DataFrame) -> DataFrame:
        """Select and rename the staging columns of the silver table."""
        return silver_df.selectExpr(*self.select_list)


STAGED_CUSTOMERS = StagingModel(CUSTOMERS, (*CUSTOMERS.fields, *LINEAGE_FIELDS), {})
STAGED_ACCOUNTS = StagingModel(
    ACCOUNTS, (*ACCOUNT_HISTORY_FIELDS,), {"status": "account_status"}
)
STAGED_MERCHANTS = StagingModel(MERCHANTS, (*MERCHANTS.fields, *LINEAGE_FIELDS), {})
STAGED_TRANSACTIONS = StagingModel(
    TRANSACTIONS,
    (*TRANSACTIONS.fields,),
    {"type": "transaction_type", "timestamp": "transaction_timestamp"},
)

DIMENSIONS = {
    "dim_customers": STAGED_CUSTOMERS,
    "dim_accounts": STAGED_ACCOUNTS,
    "dim_merchant": STAGED_MERCHANTS,
}


def build_dimension(staged_df: DataFrame) -> DataFrame:
    """Drop the lineage and flag columns. Accounts keep every version, so filter on `is_current` before joining."""
    return staged_df.drop(*LINEAGE_FIELDS, "status_flag")


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension with one row per day from `start` to `end` (exclusive). Sunday is weekday 1."""
    days_df = spark.range((end - start).days, numPartitions=1)
    return with_date_attributes(
        days_df.select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
        ),
        "date_day",
    )


def with_date_attributes(df: DataFrame, time_column: str) -> DataFrame:
    """Add the date dimension attributes for a date or timestamp column. Works for any year."""
    parts = ("year", "quarter", "month", "monthname", "day", "dayofweek")
    return df.selectExpr("*", *[f"{part}({time_column}) AS {part}" for part in parts])


def select_merchant_attributes(merchants: DataFrame) -> DataFrame:
    """Select the merchant columns that `with_merchant_attributes` needs."""
    return merchants.select(MERCHANTS.key, *MERCHANT_ATTRIBUTES)


def with_merchant_attributes(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add each payment's merchant category, risk score and foreign flag, null for an unknown merchant."""
    attributes_df = select_merchant_attributes(merchants).withColumnsRenamed(
        MERCHANT_ATTRIBUTES
    )
    return lookup_join(payments, attributes_df, [MERCHANTS.key])


@dataclass(frozen=True)
class StarSchema:
    """The current state of the model, derived lazily from raw tables for analyses that need no warehouse.

    `payments` and `fact` use the column names of the published fact table, so analyses can run on either source.
    """

    raw: RawTables
    sift: bool = False

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create the model from a directory of raw tables."""
        return cls(RawTables(spark, data_dir))

    def known_before(self, cutoff: date | None) -> Self:
        """Return the model restricted to rows ingested before `cutoff`, or unrestricted if it is None."""
        return replace(self, raw=self.raw.delivered_before(cutoff))

    def sifted(self) -> Self:
        """Return a copy that eagerly runs a few narrow jobs so that only payments with duplicate ids are shuffled."""
        return replace(self, sift=True)

    def customers(self) -> DataFrame:
        """Return the latest cleaned record for each customer."""
        return deduplicate_and_clean(CUSTOMERS, self.raw.rows(CUSTOMERS))

    def accounts(self) -> DataFrame:
        """Return the latest cleaned record for each account."""
        return deduplicate_and_clean(ACCOUNTS, self.raw.rows(ACCOUNTS))

    def merchants(self) -> DataFrame:
        """Return the latest cleaned record for each merchant."""
        return deduplicate_and_clean(MERCHANTS, self.raw.rows(MERCHANTS))

    def payments(self, *columns: str) -> DataFrame:
        """Return the latest staged record per transaction. Pass `columns` to skip reading the columns after them."""
        source_names = {
            STAGED_TRANSACTIONS.renamed.get(name, name): name
            for name in TRANSACTIONS.fields
        }
        projection = {name: source_names[name] for name in columns or source_names}
        latest_df = latest(
            self.raw.rows(TRANSACTIONS),
            [TRANSACTIONS.key],
            columns=list(projection.values()),
            sift=self.sift,
        )
        latest_df = latest_df.toDF(*projection)
        return (
            latest_df.withColumn("channel", normalize_text("channel"))
            if "channel" in projection
            else latest_df
        )

    def fact(self, *columns: str) -> DataFrame:
        """Return payments enriched with merchant attributes. `columns` is passed to `payments`."""
        return self._enriched(self.payments(*columns))

    def recent_fact(self, cutoff: datetime | None) -> DataFrame:
        """Return the fact rows with a timestamp after `cutoff`, or all rows if it is None.

        Only transactions with a raw record after the cutoff are deduplicated. All of their records are considered,
        since a correction may backdate a transaction. If they make up a large share of the table, checking all ids
        for duplicates (`sift`) is cheaper than prefiltering.
        """
        if cutoff is None:
            return self.fact()
        raw_df = self.raw.rows(TRANSACTIONS)
        is_recent = F.col("timestamp") > F.lit(cutoff)
        recent_ids_df = raw_df.filter(is_recent).select(TRANSACTIONS.key)
        if not self.sift or recent_ids_df.count() < raw_df.count() * _LARGE_TABLE_RATIO:
            raw_df = rows_possibly_among(raw_df, recent_ids_df)
        latest_df = deduplicate_and_clean(TRANSACTIONS, raw_df, self.sift).filter(
            is_recent
        )
        return self._enriched(STAGED_TRANSACTIONS.apply(latest_df))

    def _enriched(self, payments: DataFrame) -> DataFrame:
        merchants = select_merchant_attributes(self.merchants())
        return with_merchant_attributes(
            payments, broadcast_if_fits(merchants) if self.sift else merchants
        )
