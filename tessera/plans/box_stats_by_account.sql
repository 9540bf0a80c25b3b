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
    SELECT metric, account_id, value AS value,
           ntile(4) OVER (PARTITION BY metric, account_id ORDER BY value NULLS FIRST) AS tile
    FROM long
),
breaks AS (
    SELECT metric, account_id, count(*) AS n_rows,
           max(value) FILTER (WHERE tile = 1) AS q1,
           max(value) FILTER (WHERE tile = 2) AS median,
           max(value) FILTER (WHERE tile = 3) AS q3
    FROM tiled GROUP BY metric, account_id
),
stats AS (
    SELECT *, CAST(q1 AS DOUBLE) - 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS lower_fence,
           CAST(q3 AS DOUBLE) + 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS upper_fence
    FROM breaks
),
outliers AS (
    SELECT s.metric, s.account_id, count(x.value) FILTER (WHERE x.value < s.lower_fence OR x.value > s.upper_fence) AS n_outliers
    FROM stats s LEFT JOIN long x ON s.metric IS NOT DISTINCT FROM x.metric AND s.account_id IS NOT DISTINCT FROM x.account_id
    GROUP BY s.metric, s.account_id
)
SELECT s.metric, s.account_id, CAST(s.n_rows AS BIGINT) AS n_rows, CAST(q1 AS BIGINT) AS q1,
       CAST(median AS BIGINT) AS median, CAST(q3 AS BIGINT) AS q3, lower_fence, upper_fence,
       CAST(n_outliers AS BIGINT) AS n_outliers
FROM stats s JOIN outliers o ON s.metric = o.metric AND s.account_id = o.account_id
