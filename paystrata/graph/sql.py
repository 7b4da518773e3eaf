"""DuckDB reference queries that the tests use to verify the results of the graph queries."""

from paystrata.sources.sql import WITH_TABLES

_CUSTOMER_EDGES_CTE = f"""{WITH_TABLES},
people AS (SELECT * FROM customers WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM people WHERE email LIKE '%@%'
    UNION ALL SELECT customer_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM people
),
links AS (SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact))
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""{_CUSTOMER_EDGES_CTE},
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM people
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(reached) AS cluster_id FROM reach GROUP BY 1)
"""

FRAUD_RING_COMPONENTS = f"""{WITH_TABLES},
links AS (
    SELECT account_id, merchant_id, count(*) AS frauds FROM payments
    WHERE is_fraud AND account_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
),
reach(account_id, reached) AS (
    SELECT account_id, account_id FROM links
    UNION
    SELECT r.account_id, b.account_id
    FROM reach r JOIN links a ON a.account_id = reached JOIN links b ON b.merchant_id = a.merchant_id
),
members AS (
    SELECT * FROM links JOIN (SELECT account_id, min(reached) AS ring_id FROM reach GROUP BY 1) USING (account_id)
),
rings AS (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts, count(DISTINCT merchant_id) AS ring_merchants,
        sum(frauds)::BIGINT AS ring_frauds
    FROM members GROUP BY 1 HAVING ring_accounts >= 2
)
SELECT * FROM (
    SELECT 'account' AS node_type, account_id AS node_id, ring_id FROM members
    UNION SELECT 'merchant', merchant_id, ring_id FROM members
) JOIN rings USING (ring_id)
"""

CUSTOMER_HOPS_TO_FRAUD = f"""{_CUSTOMER_EDGES_CTE},
sources AS (
    SELECT customer_id FROM payments JOIN accounts USING (account_id) JOIN people USING (customer_id)
    WHERE is_fraud GROUP BY 1 HAVING count(*) >= 3
),
search(customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM sources
    UNION ALL
    SELECT other, hops + 1, min(nearest_source_id) FROM search JOIN links ON one = customer_id
    WHERE other NOT IN (SELECT customer_id FROM recurring.search) GROUP BY 1, 2
)
SELECT customer_id, hops, nearest_source_id FROM people LEFT JOIN search USING (customer_id)
"""

_DIRECTED_EDGES_CTE = f"""{WITH_TABLES},
pairs AS (
    SELECT account_id, merchant_id, count(*) AS weight, count(*) FILTER (is_fraud) AS frauds
    FROM payments WHERE account_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2
),
arcs(node, neighbour, weight, frauds) AS MATERIALIZED (
    SELECT ['account', account_id], ['merchant', merchant_id], weight, frauds FROM pairs
    UNION ALL SELECT ['merchant', merchant_id], ['account', account_id], weight, frauds FROM pairs
)
"""

FRAUD_DENSE_CORE = f"""{_DIRECTED_EDGES_CTE},
peeling(node, neighbour, settled) AS (
    SELECT node, neighbour, false FROM arcs WHERE frauds > 0
    UNION ALL
    SELECT node, neighbour, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY node), count(*) OVER (PARTITION BY neighbour)) >= 3 AS stays
        FROM peeling WHERE NOT settled
    )
    QUALIFY stays
)
SELECT node[1] AS node_type, node[2] AS node_id, count(*) FILTER (settled) AS core_degree,
    count(DISTINCT neighbour) AS full_degree
FROM peeling GROUP BY 1, 2 HAVING core_degree > 0
"""

FRAUD_RISK_PROPAGATION = f"""{_DIRECTED_EDGES_CTE},
nodes AS MATERIALIZED (
    SELECT node, sum(weight) AS degree,
        coalesce(sum(frauds) FILTER (node[1] = 'account') / (SELECT nullif(sum(frauds), 0) FROM pairs), 0) AS prior
    FROM arcs GROUP BY 1
),
spread(step, node, degree, score) AS (
    SELECT 0, node, degree, prior FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.degree, 0.85 * sum(score * weight / s.degree) + 0.15 * prior
    FROM spread s JOIN arcs a ON a.node = s.node JOIN nodes n ON n.node = a.neighbour
    WHERE step < 20 GROUP BY step, n.node, n.degree, prior
)
SELECT node[1] AS node_type, node[2] AS node_id, score FROM spread WHERE step = 20
"""
