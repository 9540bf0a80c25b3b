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
sets AS (
    SELECT metric, true AS is_total, CAST(NULL AS VARCHAR) AS post_type, value FROM long
    UNION ALL
    SELECT metric, false AS is_total, post_type, value FROM long
),
tiled AS (
    SELECT metric, is_total, post_type, value AS value,
           ntile(4) OVER (PARTITION BY metric, is_total, post_type ORDER BY value NULLS FIRST) AS tile
    FROM sets
),
breaks AS (
    SELECT metric, is_total, post_type, count(*) AS n_rows,
           max(value) FILTER (WHERE tile = 1) AS q1,
           max(value) FILTER (WHERE tile = 2) AS median,
           max(value) FILTER (WHERE tile = 3) AS q3
    FROM tiled GROUP BY metric, is_total, post_type
),
stats AS (
    SELECT *, CAST(q1 AS DOUBLE) - 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS lower_fence,
           CAST(q3 AS DOUBLE) + 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS upper_fence
    FROM breaks
)
SELECT metric, is_total, post_type, CAST(n_rows AS BIGINT) AS n_rows, CAST(q1 AS BIGINT) AS q1, CAST(median AS BIGINT) AS median, CAST(q3 AS BIGINT) AS q3, lower_fence, upper_fence FROM stats
