"""DuckDB reference queries that give the expected results of the data quality checks in tests."""

from paystrata.entities import ACCOUNTS, TRANSACTIONS
from paystrata.plans.sql import build_incremental_merge_query
from paystrata.sources.sql import WITH_TABLES, cents, build_fact_query


def build_csv_records_query(lines_table: str) -> str:
    """Build a query that parses CSV lines into a `fields` list, skipping file headers and blank lines."""
    raw_fields = (
        """regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    )
    unquoted = """CASE WHEN piece LIKE '"%"' THEN replace(piece[2:-2], '""', '"') ELSE piece END"""
    return rf"""
        SELECT *, [nullif({unquoted}, '') FOR piece IN {raw_fields}] AS fields,
            make_timestamp(epoch_us(min(ingested_at) OVER (PARTITION BY source_file))) AS arrived_at
        FROM {lines_table}
        QUALIFY line_no > min(line_no) OVER (PARTITION BY source_file) AND regexp_matches(line_text, '[^\x00-\x20]')
    """


def csv_value_sql(position: int, data_type: str) -> str:
    """Return SQL that casts the `fields` element at 1-based `position` to `data_type`, or null if it is malformed."""
    pattern = {
        "string": "(?s).*",
        "int": r"[-+]?\d+",
        "double": r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp": r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d",
        "boolean": "(?i)true|false",
    }[data_type]
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {data_type}) END"


_TRANSACTION_RULES = {
    "amount_positive": "amount > 0",
    "known_status": "status IN ('approved', 'declined', 'reversed')",
    "known_type": "type IN ('purchase', 'withdrawal', 'transfer', 'deposit')",
    "not_future": "timestamp <= ingested_at",
}
_RULES = [
    *[("raw_transactions", name, rule) for name, rule in _TRANSACTION_RULES.items()],
    ("raw_accounts", "dates_in_order", "close_date >= open_date"),
    ("raw_merchants", "risk_in_range", "risk_score BETWEEN 0 AND 1"),
    ("raw_customers", "email_has_at", "email LIKE '%@%'"),
]
_RULE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{name}', count(*), count(*) FILTER (NOT ({rule})) FROM {table}"
    for table, name, rule in _RULES
)
_FAILED_RULE_NAMES_SQL = ", ".join(
    f"CASE WHEN NOT ({rule}) THEN '{name}' END"
    for name, rule in _TRANSACTION_RULES.items()
)
_REQUIRED_COLUMNS = {
    "raw_transactions": "transaction_id account_id merchant_id amount timestamp",
    "raw_customers": "customer_id",
    "raw_accounts": "account_id customer_id",
    "raw_merchants": "merchant_id category",
}
_PAYLOAD_COLUMNS = list(TRANSACTIONS.fields)[1:]
_VARYING_COLUMN_NAMES_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _PAYLOAD_COLUMNS
)
_CHANGED_COLUMN_NAMES_SQL = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in list(ACCOUNTS.fields)[1:]
)

CSV_QUARANTINE = f"""
SELECT source_file, line_no, line_text,
    CASE
        WHEN len(fields) <> 9 THEN 'field_count'
        WHEN fields[5] IS NOT NULL AND {csv_value_sql(5, "double")} IS NULL THEN 'bad_amount'
        WHEN fields[7] IS NOT NULL AND {csv_value_sql(7, "timestamp")} IS NULL THEN 'bad_timestamp'
        WHEN fields[9] IS NOT NULL AND {csv_value_sql(9, "boolean")} IS NULL THEN 'bad_is_fraud'
    END AS reason
FROM ({build_csv_records_query("transaction_file_lines")}) WHERE reason IS NOT NULL
"""

DQ_REPORT = f"""
SELECT *, coalesce(round_even((total - failed) * 10000 / nullif(total, 0), 0) / 10000, 0) AS pass_rate
FROM ({_RULE_COUNTS_SQL}) counts(table_name, check_name, total, failed)
"""

DQ_FAILED_ROWS = f"""{WITH_TABLES}
SELECT *, concat_ws(',', {_FAILED_RULE_NAMES_SQL}) AS failed_checks FROM transaction_rows WHERE failed_checks <> ''
"""

CHECK_UNIQUE_KEYS = f"""{WITH_TABLES},
ids(table_name, snapshot_at, key_value) AS (
    SELECT 'raw_transactions', NULL::TIMESTAMP, transaction_id FROM transaction_rows
    UNION ALL SELECT 'raw_customers', ingested_at, customer_id FROM customer_rows
    UNION ALL SELECT 'raw_accounts', ingested_at, account_id FROM account_rows
    UNION ALL SELECT 'raw_merchants', ingested_at, merchant_id FROM merchant_rows
    UNION ALL SELECT 'account_history', NULL, account_id FROM history_rows WHERE is_current
)
SELECT *, count(*) AS occurrences FROM ids WHERE key_value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CHECK_NOT_NULL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total,
        count(*) - count({name}) AS null_count, count(*) = count({name}) AS passed
    FROM {table}
    """ for table, names in _REQUIRED_COLUMNS.items() for name in names.split())

CHECK_REFERENCES = WITH_TABLES + " UNION ALL ".join(
    f"""
    SELECT '{source}_{target}' AS relation, {target}_id AS missing_id, count(*) AS row_count,
        min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM {source}_rows s
    WHERE {target}_id IS NOT NULL AND NOT EXISTS (FROM {target}_rows t WHERE t.{target}_id = s.{target}_id)
    GROUP BY 2
    """
    for source, target in (
        ("transaction", "account"),
        ("transaction", "merchant"),
        ("account", "customer"),
    )
)

DATASET_SUMMARY = f"""{WITH_TABLES}
SELECT (SELECT count(*) FROM customers) AS customer_count, (SELECT count(*) FROM accounts) AS account_count,
    (SELECT count(*) FROM merchants) AS merchant_count, count(DISTINCT timestamp::DATE) AS day_count,
    count(*) AS transaction_count, count(*) FILTER (is_fraud) / nullif(count(*), 0) AS fraud_rate
FROM payments
"""

REDELIVERY_AUDIT = f"""{WITH_TABLES},
deliveries AS (
    SELECT *, struct_pack({", ".join(_PAYLOAD_COLUMNS)}) AS payload,
        ingested_at = max(ingested_at) OVER (PARTITION BY transaction_id) AS in_last_load
    FROM transaction_rows WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, count(*) AS delivery_count, count(DISTINCT payload) AS version_count,
    concat_ws(',', {_VARYING_COLUMN_NAMES_SQL}) AS changed_columns,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    count(DISTINCT payload) FILTER (in_last_load) > 1 AS latest_is_tied
FROM deliveries GROUP BY 1 HAVING count(*) > 1
"""

DELIVERY_LATENESS = f"""{WITH_TABLES},
dated AS (SELECT * FROM transaction_rows WHERE transaction_id IS NOT NULL AND timestamp IS NOT NULL),
loads AS (SELECT ingested_at, max(timestamp) AS newest FROM dated GROUP BY 1),
firsts AS (
    SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, timestamp) = 1
),
lags AS (
    SELECT timestamp::DATE AS transaction_date,
        floor((epoch_us(ingested_at) - epoch_us(timestamp)) / 1e6)::BIGINT AS seconds,
        EXISTS (FROM loads l WHERE l.ingested_at < f.ingested_at AND l.newest >= f.timestamp) AS behind
    FROM firsts f
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY transaction_date ORDER BY seconds)
        // count(*) OVER (PARTITION BY transaction_date) AS reached
    FROM lags
)
SELECT transaction_date, count(*) AS transaction_count, count(*) FILTER (behind) AS behind_mark_count,
    min(seconds) FILTER (reached >= 50) AS p50_lag_seconds, min(seconds) FILTER (reached >= 99) AS p99_lag_seconds,
    max(seconds) AS max_lag_seconds
FROM ranked GROUP BY 1
"""

FRAUD_LABEL_MATURITY = f"""{WITH_TABLES},
loads AS (
    SELECT transaction_id, ingested_at, count(*) FILTER (is_fraud) > 0 AS fraudulent
    FROM transaction_rows WHERE transaction_id IS NOT NULL GROUP BY 1, 2
),
changes AS (
    SELECT *, lag(fraudulent) OVER life AS earlier,
        (epoch_us(ingested_at) - epoch_us(min(ingested_at) OVER life)) // 86400000000 AS days_after_delivery
    FROM loads WINDOW life AS (PARTITION BY transaction_id ORDER BY ingested_at)
    QUALIFY fraudulent IS DISTINCT FROM earlier
)
SELECT days_after_delivery, count(*) FILTER (fraudulent > earlier) AS labels_added,
    count(*) FILTER (fraudulent < earlier) AS labels_withdrawn, count(*) FILTER (is_final) AS payments_settled,
    count(*) FILTER (is_final AND fraudulent) AS settled_as_fraud
FROM (SELECT *, ingested_at = max(ingested_at) OVER (PARTITION BY transaction_id) AS is_final FROM changes) GROUP BY 1
"""

DAILY_VOLUME_ALERTS = f"""{WITH_TABLES},
dates AS (
    SELECT unnest(generate_series(min(timestamp::DATE), max(timestamp::DATE), INTERVAL 1 DAY))::DATE AS transaction_date
    FROM payments
),
counts AS (
    SELECT transaction_date, count(timestamp) AS transaction_count
    FROM dates LEFT JOIN payments ON timestamp::DATE = transaction_date GROUP BY 1
),
expectations AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 4 THEN median(e.transaction_count) END
        FROM counts e WHERE c.transaction_date - e.transaction_date IN (7, 14, 21, 28)
    ) AS expected_count
    FROM counts c
)
SELECT *, CASE
    WHEN transaction_count = 0 THEN 'missing'
    WHEN transaction_count < expected_count / 2 THEN 'low'
    WHEN transaction_count > expected_count * 2 THEN 'high'
END AS alert
FROM expectations
"""

FACT_RECONCILIATION = f"""{WITH_TABLES},
published AS ({build_fact_query("ingested_at < '2024-03-01'")}),
incremental AS (SELECT *, true AS held FROM ({build_incremental_merge_query("published", "fact")}))
SELECT f.transaction_id,
    CASE
        WHEN i.held IS NULL THEN 'missing'
        WHEN (f.account_id, f.merchant_id, f.transaction_type, f.amount, f.channel, f.transaction_timestamp,
                f.status, f.is_fraud)
            IS DISTINCT FROM (i.account_id, i.merchant_id, i.transaction_type, i.amount, i.channel,
                i.transaction_timestamp, i.status, i.is_fraud)
            THEN 'stale_transaction'
        WHEN (f.merchant_category, f.merchant_risk_score, f.merchant_is_foreign)
            IS DISTINCT FROM (i.merchant_category, i.merchant_risk_score, i.merchant_is_foreign)
            THEN 'stale_merchant'
    END AS issue,
    f.transaction_timestamp, f.amount
FROM fact f LEFT JOIN incremental i ON i.transaction_id IS NOT DISTINCT FROM f.transaction_id
WHERE issue IS NOT NULL
"""

_SUMMARY_METRICS_TEMPLATE = f"""
SELECT transaction_timestamp::DATE AS transaction_date, merchant_category, channel, count(*) AS n,
    count(*) FILTER (is_fraud) AS frauds, sum({cents("amount")}) AS volume
FROM ({{}}) WHERE transaction_timestamp < '2024-03-01' GROUP BY 1, 2, 3
"""

FRAUD_SUMMARY_RESTATEMENT = f"""{WITH_TABLES},
o AS ({_SUMMARY_METRICS_TEMPLATE.format(build_fact_query("ingested_at < '2024-03-01'"))}),
n AS ({_SUMMARY_METRICS_TEMPLATE.format(build_fact_query())})
SELECT coalesce(o.transaction_date, n.transaction_date) AS transaction_date,
    coalesce(o.merchant_category, n.merchant_category) AS merchant_category, coalesce(o.channel, n.channel) AS channel,
    coalesce(o.n, 0) AS old_count, coalesce(n.n, 0) AS new_count,
    coalesce(o.frauds, 0) AS old_fraudulent, coalesce(n.frauds, 0) AS new_fraudulent,
    coalesce(o.volume, 0)::DOUBLE AS old_volume, coalesce(n.volume, 0)::DOUBLE AS new_volume
FROM o FULL JOIN n ON o.transaction_date = n.transaction_date
    AND o.merchant_category IS NOT DISTINCT FROM n.merchant_category AND o.channel IS NOT DISTINCT FROM n.channel
WHERE old_count <> new_count OR old_fraudulent <> new_fraudulent OR coalesce(o.volume, 0) <> coalesce(n.volume, 0)
"""

ACCOUNT_SNAPSHOT_DIFF = f"""{WITH_TABLES},
steps AS (
    SELECT ingested_at AS snapshot_at, lag(ingested_at) OVER (ORDER BY ingested_at) AS previous_at
    FROM (SELECT DISTINCT ingested_at FROM account_rows) QUALIFY previous_at IS NOT NULL
),
o AS (SELECT * FROM account_snapshots JOIN steps ON ingested_at = previous_at),
n AS (SELECT * FROM account_snapshots JOIN steps ON ingested_at = snapshot_at)
SELECT snapshot_at, account_id,
    CASE WHEN o.ingested_at IS NULL THEN 'added' WHEN n.ingested_at IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_NAMES_SQL}) END AS changed_columns
FROM o FULL JOIN n USING (snapshot_at, account_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

MONTHLY_FEATURE_DRIFT = f"""{WITH_TABLES},
dated AS (SELECT *, date_trunc('month', timestamp)::DATE AS seen_in FROM payments WHERE timestamp IS NOT NULL),
observed(feature, seen_in, value) AS (
    SELECT 'channel', seen_in, lower(trim(channel, ' ')) FROM dated
    UNION ALL SELECT 'type', seen_in, type FROM dated
    UNION ALL SELECT 'hour', seen_in, hour(timestamp)::VARCHAR FROM dated
    UNION ALL SELECT 'amount_band', seen_in,
        CASE WHEN amount < 10 THEN 'small' WHEN amount < 50 THEN 'modest' WHEN amount < 250 THEN 'medium'
            WHEN amount >= 250 THEN 'large' END
    FROM dated
),
pairs AS (
    SELECT seen_in AS transaction_month, min(seen_in) OVER () AS base FROM (SELECT DISTINCT seen_in FROM dated)
    QUALIFY transaction_month > base
),
counts AS (
    SELECT feature, transaction_month, value,
        count(*) FILTER (seen_in > base) AS n, count(*) FILTER (seen_in = base) AS b
    FROM observed JOIN pairs ON seen_in IN (transaction_month, base) GROUP BY 1, 2, 3
),
shares AS (
    SELECT feature, transaction_month, (n + 0.5) / (sum(n) OVER w + 0.5 * count(*) OVER w) AS p,
        (b + 0.5) / (sum(b) OVER w + 0.5 * count(*) OVER w) AS q
    FROM counts WINDOW w AS (PARTITION BY feature, transaction_month)
)
SELECT feature, transaction_month, count(*) AS value_count, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY 1, 2
"""
