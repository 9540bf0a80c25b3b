SELECT channel, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM acquisitions
WHERE channel IS NOT NULL AND channel NOT IN (SELECT name FROM acq_channels)
GROUP BY channel
