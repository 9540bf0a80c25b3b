WITH ratios AS (
    SELECT post_id, collected_at, post_type, account_id,
           impressions,
           (1000 * likes) // NULLIF(impressions, 0) AS likes_per_mille,
           (1000 * shares) // NULLIF(impressions, 0) AS shares_per_mille,
           (1000 * follows) // NULLIF(impressions, 0) AS follows_per_mille,
           (1000 * reach) // NULLIF(impressions, 0) AS reach_per_mille
    FROM posts
),
long AS (
    SELECT post_id, collected_at, post_type, account_id, 'impressions' AS metric, impressions AS value FROM ratios
    UNION ALL
    SELECT post_id, collected_at, post_type, account_id, 'likes_per_mille' AS metric, likes_per_mille AS value FROM ratios
    UNION ALL
    SELECT post_id, collected_at, post_type, account_id, 'shares_per_mille' AS metric, shares_per_mille AS value FROM ratios
    UNION ALL
    SELECT post_id, collected_at, post_type, account_id, 'follows_per_mille' AS metric, follows_per_mille AS value FROM ratios
    UNION ALL
    SELECT post_id, collected_at, post_type, account_id, 'reach_per_mille' AS metric, reach_per_mille AS value FROM ratios
),
tiled AS (
    SELECT metric, value AS value,
           ntile(4) OVER (PARTITION BY metric ORDER BY value NULLS FIRST) AS tile
    FROM long
),
breaks AS (
    SELECT metric, count(*) AS n_rows,
           max(value) FILTER (WHERE tile = 1) AS q1,
           max(value) FILTER (WHERE tile = 2) AS median,
           max(value) FILTER (WHERE tile = 3) AS q3
    FROM tiled GROUP BY metric
),
stats AS (
    SELECT *, CAST(q1 AS DOUBLE) - 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS lower_fence,
           CAST(q3 AS DOUBLE) + 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS upper_fence
    FROM breaks
),
outside AS (
    SELECT l.metric, l.post_id, l.collected_at, l.value
    FROM long l JOIN stats s ON l.metric = s.metric
    WHERE l.value < s.lower_fence OR l.value > s.upper_fence
)
SELECT metric,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY value, post_id, collected_at) AS BIGINT) AS position,
       post_id, collected_at, value
FROM outside
