WITH distinct_rows AS (
    SELECT DISTINCT customer_id, channel, cost, conversion_rate, revenue FROM acquisitions
),
single AS (
    SELECT customer_id FROM distinct_rows GROUP BY customer_id HAVING count(*) = 1
),
first_time AS (
    SELECT customer_id, min(acquired_at) AS acquired_at FROM acquisition_dates GROUP BY customer_id
)
SELECT c.channel_id, CAST(date_trunc('month', f.acquired_at) AS DATE) AS month, c.name,
       CAST(count(*) AS BIGINT) AS n_customers, avg(cost) AS mean_cost, avg(revenue) AS mean_revenue,
       avg(CASE WHEN cost <> 0 THEN (revenue - cost) * conversion_rate / cost END) AS mean_lifetime_value
FROM distinct_rows r
JOIN single USING (customer_id)
JOIN acq_channels c ON r.channel = c.name
LEFT JOIN first_time f USING (customer_id)
WHERE cost IS NOT NULL AND conversion_rate IS NOT NULL AND revenue IS NOT NULL
GROUP BY ALL
