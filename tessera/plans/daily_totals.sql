WITH daily AS (
    SELECT CAST(coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS publish_date, CAST(count(*) AS BIGINT) AS n_posts,
           CAST(sum(impressions) AS BIGINT) AS total_impressions,
           CAST(sum(likes) AS BIGINT) AS total_likes
    FROM posts GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY publish_date NULLS FIRST) AS INTEGER) AS position,
       publish_date, n_posts, total_impressions, total_likes
FROM daily
