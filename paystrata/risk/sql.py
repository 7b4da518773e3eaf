"""DuckDB reference queries that the tests use to verify the output of the risk jobs."""

from paystrata.entities import TRANSACTIONS
from paystrata.sources.sql import WITH_TABLES, cents, build_latest_rows_query

AMOUNT_CENTS_SQL = f"({cents('amount')} * 100)::DOUBLE"


def build_scoring_query(relation: str) -> str:
    """Build a query that adds the signals and score to fact rows with `baseline_cents`."""
    return f"""
        SELECT *, coalesce(merchant_risk_score > 0.2::DOUBLE, false) AS risky_merchant,
            coalesce(hour(transaction_timestamp) < 5, false) AS night,
            coalesce(merchant_is_foreign AND channel = 'web', false) AS cross_border_web,
            coalesce({AMOUNT_CENTS_SQL} > 3 * baseline_cents, false) AS large_amount,
            least(0.95, 0.004 * if(risky_merchant, 6, 1) * if(night, 4, 1) * if(cross_border_web, 3, 1)
                * if(large_amount, 5, 1))::DOUBLE AS score
        FROM {relation}
    """


WITH_SCORES = f"""{WITH_TABLES},
baselines AS (SELECT account_id, median({AMOUNT_CENTS_SQL}) AS baseline_cents FROM payments GROUP BY 1),
scores AS ({build_scoring_query("fact LEFT JOIN baselines USING (account_id)")})
"""

_WITH_EVENTS = f"""{WITH_TABLES},
events AS (SELECT *, {cents("amount")} AS exact FROM payments WHERE account_id IS NOT NULL AND timestamp IS NOT NULL)
"""

ELIGIBLE_ACCOUNT_WEIGHTS = f"""{WITH_TABLES}
SELECT account_id, status, if(status = 'frozen', 0.1, 1) / sum(if(status = 'frozen', 0.1, 1)) OVER () AS weight
FROM accounts WHERE status IS DISTINCT FROM 'closed'
"""

MERCHANT_CATEGORY_PRIOR = f"""{WITH_TABLES}
SELECT merchant_id, category, risk_score,
    CASE category
        WHEN 'grocery' THEN 0.02 WHEN 'retail' THEN 0.04 WHEN 'restaurant' THEN 0.03
        WHEN 'travel' THEN 0.08 WHEN 'utilities' THEN 0.01 WHEN 'electronics' THEN 0.06
        WHEN 'crypto_exchange' THEN 0.55 WHEN 'money_transfer' THEN 0.45 WHEN 'gambling' THEN 0.40
    END::DOUBLE AS prior_risk
FROM merchants
"""

ACCOUNT_BASELINE = f"""{WITH_TABLES}
SELECT account_id, count(*) AS amount_count, median(amount) AS baseline
FROM payments WHERE account_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
"""

FRAUD_RISK_SCORE = f"""{WITH_SCORES}
SELECT transaction_id, account_id, risky_merchant, night, cross_border_web, large_amount, score FROM scores
"""

FRAUD_RISK_SCORE_PAST_ONLY = f"""{WITH_TABLES},
monthly AS (SELECT *, date_trunc('month', transaction_timestamp) AS since FROM fact),
baselines AS (
    SELECT account_id, since, median({AMOUNT_CENTS_SQL}) AS baseline_cents
    FROM (SELECT DISTINCT account_id, since FROM monthly) JOIN payments USING (account_id)
    WHERE timestamp < since GROUP BY 1, 2
)
SELECT transaction_id, baseline_cents / 100 AS baseline, risky_merchant, night, cross_border_web, large_amount, score
FROM ({build_scoring_query("monthly LEFT JOIN baselines USING (account_id, since)")})
"""

RISK_SIGNAL_LIFT = f"""{WITH_SCORES}
SELECT risky_merchant, night, cross_border_web, large_amount, score, count(*) AS transaction_count,
    count(*) FILTER (is_fraud) AS fraudulent_transactions, avg(is_fraud::INT) AS fraud_rate,
    avg(is_fraud::INT) / (SELECT nullif(avg(is_fraud::INT), 0) FROM scores) AS lift
FROM scores WHERE is_fraud IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

RISK_THRESHOLD_CURVE = f"""{WITH_SCORES},
labelled AS (SELECT * FROM scores WHERE is_fraud IS NOT NULL)
SELECT cut::DECIMAL(4, 3) AS threshold, count(*) AS alert_count, count(*) FILTER (is_fraud) AS frauds_caught,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS exposure_caught, frauds_caught / alert_count AS alert_precision,
    frauds_caught / (SELECT nullif(count(*), 0) FROM labelled WHERE is_fraud) AS fraud_recall
FROM (SELECT DISTINCT score AS cut FROM labelled) JOIN labelled ON score >= cut GROUP BY cut
"""

DAILY_REVIEW_QUEUE = f"""{WITH_SCORES}
SELECT transaction_timestamp::DATE AS transaction_date,
    (row_number() OVER (PARTITION BY transaction_date ORDER BY score DESC, amount DESC NULLS LAST, transaction_id))::INT
        AS queue_position,
    transaction_id, account_id, amount, score
FROM scores WHERE status = 'approved' AND transaction_id IS NOT NULL AND transaction_timestamp IS NOT NULL
QUALIFY queue_position <= 20
"""

ACCOUNT_VELOCITY_FEATURES = f"""{_WITH_EVENTS}
SELECT t.transaction_id, t.account_id,
    count(*) FILTER (p.timestamp >= t.timestamp - INTERVAL 1 HOUR) AS count_1h,
    count(*) FILTER (p.timestamp >= t.timestamp - INTERVAL 24 HOUR) AS count_24h,
    coalesce(sum(p.exact) FILTER (p.timestamp >= t.timestamp - INTERVAL 24 HOUR), 0)::DOUBLE AS amount_24h,
    count(*) FILTER (p.timestamp >= t.timestamp - INTERVAL 24 HOUR AND p.status = 'declined') AS declined_24h,
    min(epoch_us(t.timestamp) - epoch_us(p.timestamp)) // 1000000 AS seconds_since_previous,
    t.merchant_id IS NOT NULL AND count(*) FILTER (p.merchant_id = t.merchant_id) = 0 AS new_merchant
FROM events t LEFT JOIN events p ON p.account_id = t.account_id AND p.timestamp < t.timestamp
GROUP BY t.transaction_id, t.account_id, t.merchant_id
"""

DOUBLE_CHARGES = f"""{_WITH_EVENTS}
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, account_id, merchant_id, amount,
    (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER alike)) // 1000000 AS gap_seconds
FROM events
WHERE type = 'purchase' AND status = 'approved' AND amount > 0
    AND transaction_id IS NOT NULL AND merchant_id IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, merchant_id, amount ORDER BY timestamp, transaction_id)
QUALIFY timestamp <= lag(timestamp) OVER alike + INTERVAL 120 SECOND
"""

CARD_TESTING_RUNS = f"""{_WITH_EVENTS},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY timestamp, transaction_id) AS place
    FROM events WHERE transaction_id IS NOT NULL
),
breaks AS (
    SELECT *, place - 1 - lag(place, 1, 0) OVER (PARTITION BY account_id ORDER BY place) AS probe_count
    FROM ordered WHERE (status = 'declined' AND amount < 5) IS NOT TRUE
)
SELECT b.transaction_id, b.account_id, b.timestamp AS approved_at, b.amount, probe_count, p.timestamp AS first_probe_at
FROM breaks b JOIN ordered p ON p.account_id = b.account_id AND p.place = b.place - probe_count
WHERE probe_count >= 3 AND b.status = 'approved' AND b.timestamp <= p.timestamp + INTERVAL 30 MINUTE
"""

DEPOSIT_PASS_THROUGH = f"""{_WITH_EVENTS},
moves AS (SELECT * FROM events WHERE status = 'approved' AND amount > 0)
SELECT d.transaction_id, d.account_id, d.timestamp AS deposited_at, d.exact::DOUBLE AS deposit_amount,
    count(*) AS outflow_count, sum(o.exact)::DOUBLE AS outflow_amount
FROM moves d
JOIN moves o ON o.account_id = d.account_id
    AND o.timestamp > d.timestamp AND o.timestamp <= d.timestamp + INTERVAL 24 HOUR
WHERE d.type = 'deposit' AND d.exact >= 500 AND o.type IN ('withdrawal', 'transfer')
GROUP BY 1, 2, 3, d.exact HAVING sum(o.exact) * 5 >= d.exact * 4
"""

DORMANT_ACCOUNT_REACTIVATIONS = f"""{_WITH_EVENTS},
awakenings AS (
    SELECT account_id, lag(timestamp) OVER (PARTITION BY account_id ORDER BY timestamp) AS silent_since,
        timestamp AS reactivated_at
    FROM events QUALIFY timestamp >= silent_since + INTERVAL 14 DAY
)
SELECT account_id, silent_since, reactivated_at, count(*) AS burst_count,
    coalesce(sum(exact), 0)::DOUBLE AS burst_amount
FROM awakenings JOIN events USING (account_id)
WHERE timestamp BETWEEN reactivated_at AND reactivated_at + INTERVAL 24 HOUR GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

COMMON_POINT_OF_PURCHASE = f"""{_WITH_EVENTS},
visits AS (SELECT *, min(timestamp) FILTER (is_fraud) OVER (PARTITION BY account_id) AS first_fraud FROM events)
SELECT merchant_id, count(DISTINCT account_id) AS visitor_count,
    count(DISTINCT account_id) FILTER (timestamp < first_fraud AND timestamp >= first_fraud - INTERVAL 336 HOUR)
        AS victim_count,
    victim_count / visitor_count AS victim_share
FROM visits WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING victim_count >= 3
"""


def _known_counts_sql(party: str) -> str:
    other_payments_sql = f"""
        FROM versions v WHERE v.{party}_id = p.{party}_id AND v.transaction_id <> p.transaction_id
            AND v.ingested_at <= p.timestamp AND p.timestamp < v.superseded_at
    """
    return f"""
        (SELECT count(*) {other_payments_sql}) AS {party}_known_transactions,
        (SELECT count(*) {other_payments_sql} AND v.is_fraud) AS {party}_known_frauds
    """


KNOWN_FRAUD_HISTORY = f"""{WITH_TABLES},
versions AS (
    SELECT *, lead(ingested_at, 1, 'infinity') OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS superseded_at
    FROM ({build_latest_rows_query(TRANSACTIONS, "transaction_rows", per_snapshot=True)})
)
SELECT transaction_id, account_id, merchant_id, {_known_counts_sql("account")}, {_known_counts_sql("merchant")}
FROM payments p WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL
"""
