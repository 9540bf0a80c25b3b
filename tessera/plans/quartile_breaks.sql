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
    SELECT metric, value, ntile(4) OVER (PARTITION BY metric ORDER BY value NULLS FIRST) AS tile
    FROM long
),
grid AS (
    SELECT m.metric, t.tile FROM (SELECT DISTINCT metric FROM long) m
    CROSS JOIN (SELECT range AS tile FROM range(1, 5)) t
)
SELECT grid.metric, CAST(grid.tile AS INTEGER) AS tile, CAST(max(tiled.value) AS BIGINT) AS tile_break
FROM grid LEFT JOIN tiled ON grid.metric = tiled.metric AND grid.tile = tiled.tile
GROUP BY grid.metric, grid.tile
