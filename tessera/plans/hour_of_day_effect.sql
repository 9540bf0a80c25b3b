WITH parsed AS (
    SELECT *, coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) AS publish_ts
    FROM posts
)
SELECT CAST(hour(publish_ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_posts,
       avg(impressions) AS mean_impressions, avg(likes) AS mean_likes,
       avg((1000 * likes) // NULLIF(impressions, 0)) AS mean_likes_per_mille,
       CAST(sum(impressions) AS BIGINT) AS total_impressions
FROM parsed
WHERE publish_ts IS NOT NULL
GROUP BY 1
