WITH latest AS (
    SELECT *, CAST(coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS publish_date
    FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) = 1
),
top AS (
    SELECT publish_date, post_id, account_id, impressions FROM latest WHERE publish_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY publish_date ORDER BY impressions DESC NULLS LAST, post_id) = 1
),
days AS (
    SELECT publish_date, CAST(count(*) AS BIGINT) AS n_posts,
           CAST(coalesce(sum(impressions), 0) AS BIGINT) AS total_impressions
    FROM latest WHERE publish_date IS NOT NULL GROUP BY publish_date
),
tiles AS (SELECT total_impressions AS x, ntile(4) OVER (ORDER BY total_impressions) AS tile FROM days),
breaks AS (
    SELECT max(x) FILTER (tile = 1) AS q1, max(x) FILTER (tile = 2) AS median, max(x) FILTER (tile = 3) AS q3
    FROM tiles
)
SELECT publish_date, n_posts, total_impressions, median AS median_impressions, post_id AS top_post_id,
       account_id AS top_account_id, impressions / total_impressions AS top_share
FROM days JOIN top USING (publish_date), breaks
WHERE total_impressions > q3 + 1.5 * (q3 - q1)
