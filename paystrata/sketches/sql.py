"""DuckDB reference query used by the tests to validate the similarity search."""

from paystrata.sources.sql import WITH_TABLES

APPROX_SIMILAR_ACCOUNTS = f"""{WITH_TABLES},
visits AS (
    SELECT account_id, merchant_id, count(*) OVER (PARTITION BY account_id) AS size
    FROM payments WHERE account_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2 QUALIFY size >= 8
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared_merchants,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM visits a JOIN visits b ON a.merchant_id = b.merchant_id AND a.account_id < b.account_id
GROUP BY 1, 2, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
"""
