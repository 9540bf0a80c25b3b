WITH distinct_rows AS (
    SELECT DISTINCT customer_id, channel, cost, conversion_rate, revenue FROM acquisitions
),
single AS (
    SELECT customer_id FROM distinct_rows GROUP BY customer_id HAVING count(*) = 1
),
dim AS (SELECT name, min(channel_id) AS channel_id FROM acq_channels GROUP BY name),
customer AS (
    SELECT r.customer_id, r.channel, dim.channel_id, r.cost, r.conversion_rate, r.revenue,
           CASE WHEN r.cost IS NULL OR r.cost = 0 OR r.conversion_rate IS NULL OR r.revenue IS NULL THEN NULL WHEN isfinite((r.revenue - r.cost) * r.conversion_rate / r.cost) THEN (r.revenue - r.cost) * r.conversion_rate / r.cost END AS lifetime_value
    FROM distinct_rows r
    JOIN single USING (customer_id)
    LEFT JOIN dim ON r.channel = dim.name
    WHERE r.channel IS NOT NULL AND r.cost IS NOT NULL AND r.conversion_rate IS NOT NULL
      AND r.revenue IS NOT NULL
),
known AS (SELECT channel_id, lifetime_value FROM customer WHERE channel_id IS NOT NULL),
tiled AS (
    SELECT channel_id, lifetime_value AS value,
           ntile(4) OVER (PARTITION BY channel_id ORDER BY lifetime_value NULLS FIRST) AS tile
    FROM known
),
breaks AS (
    SELECT channel_id, count(*) AS n_rows,
           max(value) FILTER (WHERE tile = 1) AS q1,
           max(value) FILTER (WHERE tile = 2) AS median,
           max(value) FILTER (WHERE tile = 3) AS q3
    FROM tiled GROUP BY channel_id
),
stats AS (
    SELECT *, CAST(q1 AS DOUBLE) - 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS lower_fence,
           CAST(q3 AS DOUBLE) + 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS upper_fence
    FROM breaks
),
outliers AS (
    SELECT s.channel_id,
           count(*) FILTER (WHERE k.lifetime_value < s.lower_fence OR k.lifetime_value > s.upper_fence) AS n_outliers
    FROM stats s JOIN known k USING (channel_id) GROUP BY s.channel_id
)
SELECT channel_id, CAST(n_rows AS BIGINT) AS n_customers, q1, median, q3, lower_fence, upper_fence,
       CAST(n_outliers AS BIGINT) AS n_outliers
FROM stats JOIN outliers USING (channel_id)
