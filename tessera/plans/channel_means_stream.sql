WITH dim AS (SELECT name, min(channel_id) AS channel_id FROM acq_channels GROUP BY name)
SELECT dim.channel_id, dim.name, CAST(count(*) AS BIGINT) AS n_rows, avg(cost) AS mean_cost,
       avg(revenue) AS mean_revenue, avg(conversion_rate) AS mean_conv_rate,
       avg(CASE WHEN cost IS NULL OR cost = 0 OR conversion_rate IS NULL OR revenue IS NULL THEN NULL WHEN isfinite((revenue - cost) * conversion_rate / cost) THEN (revenue - cost) * conversion_rate / cost END) AS mean_lifetime_value
FROM acquisitions a JOIN dim ON a.channel = dim.name
GROUP BY dim.channel_id, dim.name
