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
)
SELECT metric, post_id, collected_at, value,
       CAST(ntile(4) OVER (PARTITION BY metric ORDER BY value NULLS FIRST, post_id, collected_at) AS INTEGER) AS tile
FROM long
