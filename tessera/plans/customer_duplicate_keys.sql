WITH distinct_rows AS (
    SELECT customer_id, channel, cost, conversion_rate, revenue, count(*) AS copies
    FROM acquisitions GROUP BY ALL
)
SELECT customer_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM distinct_rows
GROUP BY customer_id
HAVING sum(copies) >= 2
