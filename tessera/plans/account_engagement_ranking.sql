WITH ratios AS (
    SELECT account_id, (1000 * likes) // NULLIF(impressions, 0) AS value FROM posts
),
tiled AS (
    SELECT account_id, value,
           ntile(4) OVER (PARTITION BY account_id ORDER BY value NULLS FIRST) AS tile
    FROM ratios
),
stats AS (
    SELECT account_id, count(*) AS n_posts,
           max(value) FILTER (WHERE tile = 1) AS q1,
           max(value) FILTER (WHERE tile = 2) AS median,
           max(value) FILTER (WHERE tile = 3) AS q3
    FROM tiled GROUP BY account_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY median DESC NULLS LAST, n_posts DESC, account_id) AS position
    FROM stats
)
SELECT CAST(position AS INTEGER) AS position, account_id, CAST(n_posts AS BIGINT) AS n_posts,
       CAST(median AS BIGINT) AS median_likes_per_mille, CAST(q1 AS BIGINT) AS q1_likes_per_mille,
       CAST(q3 AS BIGINT) AS q3_likes_per_mille
FROM ranked
WHERE position <= 20
