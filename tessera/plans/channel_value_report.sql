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
means AS (
    SELECT channel_id, count(*) AS n_customers, avg(cost) AS mean_cost,
           avg(revenue) AS mean_revenue, avg(conversion_rate) AS mean_conv_rate,
           avg(lifetime_value) AS mean_lifetime_value
    FROM customer WHERE channel_id IS NOT NULL GROUP BY channel_id
),
names AS (SELECT channel_id, min(name) AS name FROM acq_channels GROUP BY channel_id)
SELECT CAST(row_number() OVER (ORDER BY mean_cost, mean_revenue DESC, mean_conv_rate DESC,
                               means.channel_id) AS INTEGER) AS position,
       means.channel_id, names.name, CAST(n_customers AS BIGINT) AS n_customers, mean_cost,
       mean_revenue, mean_conv_rate, mean_lifetime_value
FROM means JOIN names USING (channel_id)
