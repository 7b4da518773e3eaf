"""DuckDB reference queries that give the expected results of the reports in tests."""

from paystrata.entities import MERCHANTS
from paystrata.sources.sql import WITH_TABLES, cents, build_latest_rows_query

_BASE_MEASURES_SQL = """
    coalesce(sum(amount), 0) AS transaction_volume, count(*) FILTER (is_fraud) AS fraudulent_transactions,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_exposure
"""
_FRAUD_MEASURES_SQL = (
    f"{_BASE_MEASURES_SQL}, count(*) FILTER (is_fraud) / count(*) AS fraud_rate"
)

_WITH_POINT_IN_TIME = f"""{WITH_TABLES},
merchant_snapshots AS ({build_latest_rows_query(MERCHANTS, "merchant_rows", per_snapshot=True)}),
timed AS (
    SELECT *,
        (SELECT max(a.ingested_at) FROM account_rows a
            WHERE a.account_id = t.account_id AND a.ingested_at <= t.timestamp) AS account_known_at,
        (SELECT max(m.ingested_at) FROM merchant_rows m
            WHERE m.merchant_id = t.merchant_id AND m.ingested_at <= t.timestamp) AS merchant_known_at
    FROM payments t
)
"""

ACCOUNT_STATUS_CENSUS = f"""{WITH_TABLES},
dates AS (SELECT unnest(range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY))::DATE AS date_day)
SELECT date_day, account_type, status, count(DISTINCT account_id) AS account_count
FROM dates JOIN history_rows ON effective_start_date <= date_day AND coalesce(effective_end_date > date_day, true)
WHERE account_id IS NOT NULL GROUP BY 1, 2, 3
"""

TRANSACTIONS_AS_OF = f"""{_WITH_POINT_IN_TIME}
SELECT transaction_id, customer_id, account_type, a.status AS account_status, account_known_at,
    lower(trim(category, ' ')) AS merchant_category, risk_score AS merchant_risk_score, merchant_known_at
FROM timed t
LEFT JOIN account_snapshots a ON a.account_id = t.account_id AND a.ingested_at = account_known_at
LEFT JOIN merchant_snapshots m ON m.merchant_id = t.merchant_id AND m.ingested_at = merchant_known_at
"""

INACTIVE_ACCOUNT_ACTIVITY = f"""{_WITH_POINT_IN_TIME}
SELECT transaction_id, t.account_id, timestamp AS transaction_timestamp, amount,
    CASE
        WHEN timestamp::DATE < a.open_date THEN 'before_open'
        WHEN timestamp::DATE > a.close_date THEN 'after_close'
        WHEN s.status = 'frozen' THEN 'while_frozen'
    END AS reason
FROM timed t
JOIN accounts a ON a.account_id = t.account_id
LEFT JOIN account_snapshots s ON s.account_id = t.account_id AND s.ingested_at = account_known_at
WHERE t.status = 'approved' AND reason IS NOT NULL
"""

FRAUD_BY_CUSTOMER_SEGMENT = f"""{WITH_TABLES}
SELECT date_trunc('month', timestamp)::DATE AS transaction_month, risk_segment, account_type,
    count(*) AS transaction_count, count(DISTINCT c.customer_id) AS customer_count, {_FRAUD_MEASURES_SQL}
FROM payments t LEFT JOIN accounts a USING (account_id) LEFT JOIN customers c ON c.customer_id = a.customer_id
GROUP BY 1, 2, 3
"""

FRAUD_BY_CALENDAR = f"""{WITH_TABLES}
SELECT year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, strftime(d, '%b') AS monthname,
    dayofweek(d)::INT + 1 AS dayofweek, count(*) AS transaction_count, {_FRAUD_MEASURES_SQL}
FROM (SELECT *, timestamp::DATE AS d FROM payments)
GROUP BY 1, 2, 3, 4, 5
"""

FRAUD_DASHBOARD_TOTALS = f"""{WITH_TABLES}
SELECT grouping(transaction_month, merchant_category, channel)::INT AS rolled_up,
    transaction_month, merchant_category, channel,
    count(*) AS transaction_count, count(DISTINCT account_id) AS account_count, {_FRAUD_MEASURES_SQL}
FROM (SELECT *, date_trunc('month', transaction_timestamp)::DATE AS transaction_month FROM fact)
GROUP BY CUBE (transaction_month, merchant_category, channel) HAVING count(*) > 0
"""

FRAUD_RATE_TREND = f"""{WITH_TABLES},
daily AS (
    SELECT merchant_category, transaction_timestamp::DATE AS d, count(*) AS n, {_BASE_MEASURES_SQL}
    FROM fact WHERE transaction_timestamp IS NOT NULL GROUP BY 1, 2
),
dates AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS transaction_date FROM daily),
aged AS (SELECT *, transaction_date - d AS age FROM daily, dates)
SELECT merchant_category, transaction_date,
    coalesce(sum(n) FILTER (age BETWEEN 0 AND 6), 0)::BIGINT AS transactions_7d,
    coalesce(sum(fraudulent_transactions) FILTER (age BETWEEN 0 AND 6), 0)::BIGINT AS fraudulent_7d,
    fraudulent_7d / nullif(transactions_7d, 0) AS fraud_rate_7d,
    sum(fraudulent_transactions) FILTER (age BETWEEN 7 AND 13) / sum(n) FILTER (age BETWEEN 7 AND 13)
        AS previous_rate_7d,
    coalesce(sum(fraud_exposure) FILTER (age >= 0 AND age < day(transaction_date)), 0) AS exposure_month_to_date
FROM aged GROUP BY 1, 2
"""

TOP_MERCHANTS_BY_EXPOSURE = f"""{WITH_TABLES},
exposures AS (
    SELECT date_trunc('month', transaction_timestamp)::DATE AS transaction_month, merchant_category, merchant_id,
        count(*) AS fraudulent_transactions, coalesce(sum({cents("amount")}), 0) AS exposure
    FROM fact WHERE is_fraud AND transaction_timestamp IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT transaction_month, merchant_category,
    (row_number() OVER (PARTITION BY transaction_month, merchant_category ORDER BY exposure DESC, merchant_id))::INT
        AS exposure_rank,
    merchant_id, fraudulent_transactions, exposure::DOUBLE AS fraud_exposure
FROM exposures QUALIFY exposure_rank <= 10
"""

MERCHANT_FRAUD_SPIKES = f"""{WITH_TABLES},
weeks AS (
    SELECT merchant_id, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS transaction_count,
        count(*) FILTER (is_fraud) AS fraudulent_transactions
    FROM payments WHERE merchant_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, w.transaction_count
    * ((coalesce(sum(p.fraudulent_transactions), 0) + 1) / (coalesce(sum(p.transaction_count), 0) + 100))
    AS expected_frauds
FROM weeks w LEFT JOIN weeks p ON p.merchant_id = w.merchant_id AND w.week_start - p.week_start BETWEEN 1 AND 28
GROUP BY 1, 2, 3, 4 HAVING w.fraudulent_transactions >= greatest(5, 4 * expected_frauds)
"""

MERCHANT_SCORECARD = f"""{WITH_TABLES},
cards AS (
    SELECT m.merchant_id, category, risk_score, count(t.merchant_id) AS transaction_count,
        count(DISTINCT account_id) AS account_count, median(amount) AS median_amount,
        count(*) FILTER (status = 'declined') / nullif(transaction_count, 0) AS decline_rate,
        count(*) FILTER (is_fraud) AS frauds
    FROM merchants m LEFT JOIN payments t ON t.merchant_id = m.merchant_id
    WHERE m.merchant_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (frauds), frauds / nullif(transaction_count, 0) AS fraud_rate,
    (sum(frauds) OVER peers - frauds) / nullif(sum(transaction_count) OVER peers - transaction_count, 0)
        AS peer_fraud_rate
FROM cards WINDOW peers AS (PARTITION BY category)
"""

CUSTOMER_RISK_PROFILE = f"""{WITH_TABLES},
favourites AS (
    SELECT customer_id, merchant_category AS top_category
    FROM fact JOIN accounts USING (account_id) WHERE merchant_category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, merchant_category) = 1
)
SELECT c.customer_id, risk_segment, count(DISTINCT a.account_id) AS account_count,
    count(f.account_id) AS transaction_count, {_BASE_MEASURES_SQL}, count(DISTINCT merchant_id) AS merchant_count,
    max(transaction_timestamp) AS last_transaction_at, top_category
FROM customers c
LEFT JOIN favourites USING (customer_id)
LEFT JOIN accounts a ON a.customer_id = c.customer_id
LEFT JOIN fact f ON f.account_id = a.account_id
WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id, risk_segment, top_category
"""
