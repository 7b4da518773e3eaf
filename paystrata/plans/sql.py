"""DuckDB reference queries that the tests use as expected results for the silver and gold jobs."""

from paystrata.entities import CUSTOMERS
from paystrata.sources.sql import WITH_TABLES, build_fact_query, build_latest_rows_query


def build_summary_query(fact_table: str) -> str:
    """Build the daily fraud summary query for a fact table."""
    return f"""
        SELECT transaction_timestamp::DATE AS transaction_date, merchant_category, channel,
            count(*) AS transaction_count, sum(amount) AS transaction_volume,
            count(*) FILTER (is_fraud) AS fraudulent_transactions,
            sum(CASE WHEN is_fraud THEN amount ELSE 0 END) AS fraud_exposure,
            count(*) FILTER (is_fraud) / count(*) AS fraud_rate
        FROM {fact_table} GROUP BY 1, 2, 3
    """


def build_incremental_rows_query(
    target: str, source: str, lookback_hours: int = 0
) -> str:
    """Build a query for the source rows that an incremental run loads into the target fact table."""
    watermark = f"(SELECT max(transaction_timestamp) - INTERVAL {lookback_hours} HOUR FROM {target})"
    return f"SELECT * FROM {source} WHERE {watermark} IS NULL OR transaction_timestamp > {watermark}"


def build_incremental_merge_query(
    target: str, source: str, lookback_hours: int = 0
) -> str:
    """Build a query for the target fact table after one incremental upsert."""
    return f"""
        SELECT * EXCLUDE (run)
        FROM (
            SELECT *, 0 AS run FROM {target}
            UNION ALL SELECT *, 1 FROM ({build_incremental_rows_query(target, source, lookback_hours)})
        )
        QUALIFY run = max(run) OVER (PARTITION BY transaction_id)
    """


def _build_three_run_query(lookback_hours: int) -> str:
    return f"""{WITH_TABLES},
    first_run AS MATERIALIZED ({build_fact_query("ingested_at < '2024-02-01'")}),
    offered AS ({build_fact_query("ingested_at < '2024-03-01'")}),
    second_run AS MATERIALIZED ({build_incremental_merge_query("first_run", "offered", lookback_hours)})
    {build_incremental_merge_query("second_run", "fact", lookback_hours)}
    """


def _title_case_sql(column: str) -> str:
    words = (
        f"[upper(word[1]) || lower(word[2:]) FOR word IN string_split({column}, ' ')]"
    )
    return f"trim(array_to_string({words}, ' '), ' ') AS {column}"


_CLEAN_CUSTOMERS = f"""
SELECT * REPLACE (
    {_title_case_sql("first_name")}, {_title_case_sql("last_name")},
    lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone
) FROM customers
"""

_CLEAN_TRANSACTIONS = """
SELECT * REPLACE (lower(trim(channel, ' ')) AS channel),
    CASE WHEN type NOT IN ('purchase', 'withdrawal', 'transfer', 'deposit') THEN 'unexpected_type' END AS type_flag,
    CASE WHEN status NOT IN ('approved', 'declined', 'reversed') THEN 'unexpected_status' END AS status_flag
FROM payments
"""

_WITH_MERGE = f"""{WITH_TABLES},
compared AS (
    SELECT h.*, coalesce(h.is_current AND (h.account_type <> a.account_type OR h.status <> a.status), false) AS closes
    FROM history_rows h LEFT JOIN accounts a ON a.account_id = h.account_id
),
kept AS (
    SELECT * REPLACE (
        CASE WHEN closes THEN DATE '2024-05-01' ELSE effective_end_date END AS effective_end_date,
        is_current AND NOT closes AS is_current
    ) FROM compared
),
opened AS (
    SELECT *, CASE WHEN status NOT IN ('active', 'closed', 'frozen') THEN 'unexpected_status' END,
        DATE '2024-05-01', NULL::DATE, true
    FROM accounts a
    WHERE account_id IS NOT NULL AND NOT EXISTS (FROM kept k WHERE k.is_current AND k.account_id = a.account_id)
),
merged AS (SELECT * EXCLUDE (closes) FROM kept UNION ALL SELECT * FROM opened)
"""

_WITH_PUBLISHED = f"""{WITH_TABLES}, published AS ({build_fact_query("ingested_at < '2024-03-01'")})"""

SILVER_CUSTOMERS = WITH_TABLES + _CLEAN_CUSTOMERS

SILVER_MERCHANTS = f"{WITH_TABLES} SELECT * FROM merchants"

SILVER_TRANSACTIONS = WITH_TABLES + _CLEAN_TRANSACTIONS

SILVER_ACCOUNTS_MERGE = f"{_WITH_MERGE} SELECT * FROM merged"

ACCOUNT_MERGE_PREVIEW = f"""{_WITH_MERGE}
SELECT 'close' AS action, * EXCLUDE (closes) FROM kept WHERE closes UNION ALL SELECT 'open', * FROM opened
"""

SILVER_ACCOUNTS_HISTORY = f"""{WITH_TABLES},
versions AS (
    (SELECT * FROM account_snapshots QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY account_id))
    UNION ALL
    (
        SELECT s.* FROM versions v
        JOIN account_snapshots s ON s.account_id = v.account_id AND s.ingested_at > v.ingested_at
        WHERE s.account_type <> v.account_type OR s.status <> v.status
        QUALIFY s.ingested_at = min(s.ingested_at) OVER (PARTITION BY s.account_id)
    )
)
SELECT *, ingested_at::DATE AS effective_start_date, (lead(ingested_at) OVER life)::DATE AS effective_end_date,
    lead(ingested_at) OVER life IS NULL AS is_current
FROM versions WINDOW life AS (PARTITION BY account_id ORDER BY ingested_at)
"""

SILVER_CLEANSE_JOB = f"""{_WITH_MERGE}
SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_rows) AS bronze_rows, count(*) AS silver_rows,
    0::BIGINT AS flagged_rows
FROM customers
UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchant_rows), count(*), 0 FROM merchants
UNION ALL SELECT 'accounts', (SELECT count(*) FROM account_rows), count(*), count(status_flag) FROM merged
UNION ALL SELECT 'transactions', (SELECT count(*) FROM transaction_rows), count(*),
    count(coalesce(type_flag, status_flag))
FROM ({_CLEAN_TRANSACTIONS})
"""

GOLD_BUILD_JOB = f"""{WITH_TABLES}
SELECT 'stg_customers' AS model_name, 'silver' AS layer, 'view' AS materialized, 9 AS column_count,
    count(*) AS row_count
FROM customers
UNION ALL SELECT 'stg_accounts', 'silver', 'view', 12, count(*) FROM history_rows
UNION ALL SELECT 'stg_merchants', 'silver', 'view', 7, count(*) FROM merchants
UNION ALL SELECT 'stg_transactions', 'silver', 'view', 9, count(*) FROM payments
UNION ALL SELECT 'int_transactions_enriched', 'silver', 'view', 12, count(*) FROM payments
UNION ALL SELECT 'dim_customers', 'gold', 'table', 7, count(*) FROM customers
UNION ALL SELECT 'dim_accounts', 'gold', 'table', 9, count(*) FROM history_rows
UNION ALL SELECT 'dim_merchant', 'gold', 'table', 5, count(*) FROM merchants
UNION ALL SELECT 'dim_date', 'gold', 'table', 7, DATE '2027-01-01' - DATE '2023-01-01'
UNION ALL SELECT 'fact_transactions', 'gold', 'table', 12, count(*) FROM payments
UNION ALL SELECT 'fct_fraud_summary', 'gold', 'table', 8, count(*) FROM ({build_summary_query("fact")})
"""

STG_ACCOUNTS = (
    f"{WITH_TABLES} SELECT * RENAME (status AS account_status) FROM history_rows"
)

STG_TRANSACTIONS = f"""{WITH_TABLES}
SELECT * EXCLUDE (merchant_category, merchant_risk_score, merchant_is_foreign) FROM fact
"""

GOLD_DIM_CUSTOMERS = f"{WITH_TABLES} SELECT * EXCLUDE (source_file, ingested_at) FROM ({_CLEAN_CUSTOMERS})"

GOLD_DIM_ACCOUNTS = f"""{WITH_TABLES}
SELECT account_id, customer_id, account_type, status AS account_status, open_date, close_date,
    effective_start_date, effective_end_date, is_current
FROM history_rows
"""

GOLD_DIM_MERCHANT = (
    f"{WITH_TABLES} SELECT * EXCLUDE (source_file, ingested_at) FROM merchants"
)

GOLD_FACT_FULL = f"{WITH_TABLES} SELECT * FROM fact"

GOLD_FACT_INCREMENTAL = _build_three_run_query(lookback_hours=0)

FACT_LOOKBACK_MERGE = _build_three_run_query(lookback_hours=168)

FACT_PENDING_ROWS = (
    f"{_WITH_PUBLISHED} {build_incremental_rows_query('published', 'fact')}"
)

GOLD_FRAUD_SUMMARY = WITH_TABLES + build_summary_query("fact")

REPLAY_FROM_BRONZE = f"""{_WITH_PUBLISHED}
SELECT * FROM ({build_summary_query("published")}) WHERE strftime(transaction_date, '%Y-%m') IS DISTINCT FROM '2024-02'
UNION ALL SELECT * FROM ({build_summary_query("fact")}) WHERE strftime(transaction_date, '%Y-%m') = '2024-02'
"""


def _build_version_starts_cte(name: str, inequality_op: str) -> str:
    return f"""{name} AS (
        (SELECT * FROM account_snapshots QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY account_id))
        UNION ALL
        (
            SELECT s.* FROM {name} v
            JOIN account_snapshots s ON s.account_id = v.account_id AND s.ingested_at > v.ingested_at
            WHERE s.account_type {inequality_op} v.account_type OR s.status {inequality_op} v.status
            QUALIFY s.ingested_at = min(s.ingested_at) OVER (PARTITION BY s.account_id)
        )
    )"""


ACCOUNT_HISTORY_RECONCILIATION = f"""{WITH_TABLES},
{_build_version_starts_cte("plain", "<>")}, {_build_version_starts_cte("safe", "IS DISTINCT FROM")},
grid AS (
    FROM (SELECT DISTINCT ingested_at AS snapshot_at FROM account_rows), (SELECT DISTINCT account_id FROM account_rows)
)
SELECT grid.*, p.account_type AS default_type, p.status AS default_status, p.ingested_at AS default_since,
    s.account_type AS null_safe_type, s.status AS null_safe_status, s.ingested_at AS null_safe_since
FROM grid
ASOF JOIN plain p ON p.account_id = grid.account_id AND snapshot_at >= p.ingested_at
ASOF JOIN safe s ON s.account_id = grid.account_id AND snapshot_at >= s.ingested_at
WHERE p.account_type IS DISTINCT FROM s.account_type OR p.status IS DISTINCT FROM s.status
"""

CUSTOMER_ERASURE_JOB = f"""{WITH_TABLES},
due AS (
    SELECT customer_id, true AS gone FROM accounts WHERE account_id IS NOT NULL
    GROUP BY 1 HAVING count(*) = count(*) FILTER (status = 'closed')
),
bronze AS (
    SELECT * EXCLUDE (gone) REPLACE (
        if(gone, NULL, first_name) AS first_name, if(gone, NULL, last_name) AS last_name,
        if(gone, NULL, email) AS email, if(gone, NULL, phone) AS phone
    ) FROM customer_rows LEFT JOIN due USING (customer_id)
),
silver AS (WITH customers AS ({build_latest_rows_query(CUSTOMERS, "bronze")}) {_CLEAN_CUSTOMERS})
SELECT * EXCLUDE (source_file, ingested_at) FROM (
    SELECT 'bronze' AS layer, * FROM bronze
    UNION ALL SELECT 'silver', * FROM silver
    UNION ALL SELECT 'gold', * FROM silver
)
"""
