WITH dim AS (SELECT name, min(channel_id) AS channel_id FROM acq_channels GROUP BY name)
SELECT a.customer_id, a.channel, dim.channel_id
FROM acquisitions a
LEFT JOIN dim ON a.channel = dim.name
