"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from paystrata.entities import TRANSACTIONS
from paystrata.plans.sql import GOLD_FRAUD_SUMMARY, SILVER_TRANSACTIONS
from paystrata.risk.sql import AMOUNT_CENTS_SQL, build_scoring_query
from paystrata.sources.sql import WITH_TABLES, build_latest_rows_query

_WITH_EVENTS = f"""{WITH_TABLES},
events AS (
    SELECT DISTINCT transaction_id, account_id, timestamp FROM transaction_rows
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND timestamp IS NOT NULL
)
"""

STREAM_SILVER_UPSERT = SILVER_TRANSACTIONS

STREAM_FRAUD_SUMMARY = GOLD_FRAUD_SUMMARY

STREAM_RISK_ALERTS = f"""{WITH_TABLES},
baselines AS (
    SELECT account_id, median({AMOUNT_CENTS_SQL}) AS baseline_cents
    FROM ({build_latest_rows_query(TRANSACTIONS, "transaction_rows", "ingested_at < '2024-03-01'")}) GROUP BY 1
),
arrivals AS (
    SELECT transaction_id, t.ingested_at, amount, lower(trim(channel, ' ')) AS channel, baseline_cents,
        timestamp AS transaction_timestamp, risk_score AS merchant_risk_score, is_foreign AS merchant_is_foreign
    FROM transaction_rows t LEFT JOIN merchants USING (merchant_id) LEFT JOIN baselines USING (account_id)
)
SELECT transaction_id, max(score) AS score, min(ingested_at) AS first_alert_at
FROM ({build_scoring_query("arrivals")}) WHERE score >= 0.05 AND transaction_id IS NOT NULL GROUP BY 1
"""

STREAM_ACCOUNT_HISTORY = f"""{WITH_TABLES},
openings AS (
    SELECT account_id, account_type, status, ingested_at AS valid_from FROM account_snapshots
    QUALIFY [account_type, status]
        IS DISTINCT FROM lag([account_type, status]) OVER (PARTITION BY account_id ORDER BY ingested_at)
)
SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
"""

STREAM_FILE_QUALITY = f"""{WITH_TABLES}
SELECT t.source_file, count(*) AS row_count,
    count(*) FILTER (transaction_id IS NULL OR account_id IS NULL OR amount IS NULL OR timestamp IS NULL)
        AS incomplete_rows,
    count(*) FILTER (type NOT IN ('purchase', 'withdrawal', 'transfer', 'deposit')) AS unexpected_type_rows,
    count(*) FILTER (status NOT IN ('approved', 'declined', 'reversed')) AS unexpected_status_rows,
    count(t.merchant_id) - count(m.merchant_id) AS unknown_merchant_rows, max(timestamp) AS newest_timestamp
FROM transaction_rows t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id GROUP BY 1
"""

STREAM_VELOCITY_ALERTS = f"""{_WITH_EVENTS}
SELECT account_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS event_count
FROM (
    SELECT account_id, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM events
)
GROUP BY 1, 2 HAVING count(*) >= 5
"""

STREAM_ACCOUNT_SESSIONS = f"""{_WITH_EVENTS},
starts AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY account_id ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM events
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY timestamp) AS n FROM starts)
SELECT account_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS event_count
FROM numbered GROUP BY account_id, n
"""

STREAM_DECLINE_RETRIES = f"""{WITH_TABLES}
SELECT DISTINCT d.transaction_id AS declined_id, a.transaction_id AS approved_id, account_id, merchant_id, amount,
    d.timestamp AS declined_at, a.timestamp AS approved_at
FROM transaction_rows d JOIN transaction_rows a USING (account_id, merchant_id, amount)
WHERE d.status = 'declined' AND a.status = 'approved' AND d.transaction_id <> a.transaction_id
    AND a.timestamp > d.timestamp AND a.timestamp <= d.timestamp + INTERVAL 10 MINUTE
"""
