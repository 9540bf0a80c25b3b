WITH names AS (SELECT DISTINCT name FROM acq_channels),
flagged AS (
    SELECT a.*, (a.channel IS NOT NULL AND names.name IS NULL) AS unknown_channel
    FROM acquisitions a LEFT JOIN names ON a.channel = names.name
),
per_key AS (
    SELECT customer_id, count(*) AS n,
           count(*) FILTER (WHERE channel IS NULL) AS null_channel,
           count(*) FILTER (WHERE cost IS NULL) AS null_cost,
           count(*) FILTER (WHERE conversion_rate IS NULL) AS null_conversion_rate,
           count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
           count(*) FILTER (WHERE unknown_channel) AS unknown
    FROM flagged GROUP BY customer_id
)
SELECT customer_id, 'not_null' AS rule, 'channel' AS column_name, CAST(null_channel AS BIGINT) AS n_rows, true AS enforced FROM per_key WHERE null_channel > 0
UNION ALL
SELECT customer_id, 'not_null' AS rule, 'cost' AS column_name, CAST(null_cost AS BIGINT) AS n_rows, true AS enforced FROM per_key WHERE null_cost > 0
UNION ALL
SELECT customer_id, 'not_null' AS rule, 'conversion_rate' AS column_name, CAST(null_conversion_rate AS BIGINT) AS n_rows, true AS enforced FROM per_key WHERE null_conversion_rate > 0
UNION ALL
SELECT customer_id, 'not_null' AS rule, 'revenue' AS column_name, CAST(null_revenue AS BIGINT) AS n_rows, true AS enforced FROM per_key WHERE null_revenue > 0
UNION ALL
SELECT customer_id, 'primary_key', 'customer_id', CAST(n AS BIGINT), true FROM per_key WHERE n > 1
UNION ALL
SELECT customer_id, 'foreign_key', 'channel', CAST(unknown AS BIGINT), false FROM per_key WHERE unknown > 0
UNION ALL
SELECT NULL, 'min_rows', NULL, CAST(count(*) AS BIGINT), true FROM acquisitions HAVING count(*) < 2
