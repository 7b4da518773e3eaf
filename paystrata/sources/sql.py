"""DuckDB reference queries for the exports, and the CTEs shared by all reference queries.

Each package's `sql` module defines its expected results in the simplest SQL, with no regard for scale. The library
never runs these queries; the tests use them to validate the Spark jobs.
"""

from paystrata.entities import ACCOUNTS, CUSTOMERS, MERCHANTS, TRANSACTIONS, Entity


def utc_timestamp_sql(column: str) -> str:
    """Build a select expression converting a timestamp to naive UTC, regardless of the connection's time zone."""
    return f'make_timestamp(epoch_us("{column}")) AS "{column}"'


def cents(amount: str) -> str:
    """Build SQL that rounds an amount's decimal string representation to two places, half away from zero."""
    return f"try_cast(cast({amount} AS VARCHAR) AS DECIMAL(30, 2))"


def build_latest_rows_query(
    entity: Entity, source: str, predicate: str = "true", per_snapshot: bool = False
) -> str:
    """Build a query for the latest row per key, overall or within each snapshot."""
    order_by = ", ".join(
        f'"{name}" DESC NULLS LAST'
        for name in ("ingested_at", *entity.fields, "source_file")
    )
    partition_by = f"{entity.key}, ingested_at" if per_snapshot else entity.key
    return f"SELECT * FROM {source} WHERE {predicate} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def build_fact_query(
    predicate: str = "true",
    transactions: str = "transaction_rows",
    merchants: str = "merchant_rows",
) -> str:
    """Build the fact table query over the raw rows that satisfy `predicate`."""
    return f"""
        SELECT t.transaction_id, t.account_id, t.merchant_id, t.type AS transaction_type, t.amount,
            lower(trim(t.channel, ' ')) AS channel, t.timestamp AS transaction_timestamp, t.status, t.is_fraud,
            lower(trim(m.category, ' ')) AS merchant_category, m.risk_score AS merchant_risk_score,
            m.is_foreign AS merchant_is_foreign
        FROM ({build_latest_rows_query(TRANSACTIONS, transactions, predicate)}) t
        LEFT JOIN ({build_latest_rows_query(MERCHANTS, merchants, predicate)}) m ON m.merchant_id = t.merchant_id
    """


WITH_TABLES = f"""
WITH RECURSIVE
transaction_rows AS (SELECT * REPLACE ({utc_timestamp_sql("timestamp")}, {utc_timestamp_sql("ingested_at")}) FROM raw_transactions),
customer_rows AS (SELECT * REPLACE ({utc_timestamp_sql("ingested_at")}) FROM raw_customers),
account_rows AS (SELECT * REPLACE ({utc_timestamp_sql("ingested_at")}) FROM raw_accounts),
merchant_rows AS (SELECT * REPLACE ({utc_timestamp_sql("ingested_at")}) FROM raw_merchants),
history_rows AS (SELECT * REPLACE ({utc_timestamp_sql("ingested_at")}) FROM account_history),
payments AS ({build_latest_rows_query(TRANSACTIONS, "transaction_rows")}),
customers AS ({build_latest_rows_query(CUSTOMERS, "customer_rows")}),
accounts AS (
    SELECT * REPLACE (lower(trim(account_type, ' ')) AS account_type) FROM ({build_latest_rows_query(ACCOUNTS, "account_rows")})
),
account_snapshots AS (
    SELECT * REPLACE (lower(trim(account_type, ' ')) AS account_type)
    FROM ({build_latest_rows_query(ACCOUNTS, "account_rows", "account_id IS NOT NULL", per_snapshot=True)})
),
merchants AS (
    SELECT * REPLACE (lower(trim(category, ' ')) AS category) FROM ({build_latest_rows_query(MERCHANTS, "merchant_rows")})
),
fact AS ({build_fact_query()})
"""

CSV_EXPORT_SNAPSHOTS = f"""{WITH_TABLES}
SELECT nullif(customer_id, '') AS customer_id, nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name, nullif(email, '') AS email, nullif(phone, '') AS phone, signup_date,
    nullif(risk_segment, '') AS risk_segment
FROM customer_rows
"""

CSV_EXPORT_DAILY = f"""{WITH_TABLES}
SELECT timestamp::DATE AS drop_date, count(*) AS row_count, sum(amount) AS amount_total,
    count(*) FILTER (is_fraud) AS fraudulent_rows, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM transaction_rows GROUP BY 1
"""
