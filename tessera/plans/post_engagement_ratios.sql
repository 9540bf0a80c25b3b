WITH ratios AS (
    SELECT post_id, collected_at, post_type, account_id,
           impressions,
           (1000 * likes) // NULLIF(impressions, 0) AS likes_per_mille,
           (1000 * shares) // NULLIF(impressions, 0) AS shares_per_mille,
           (1000 * follows) // NULLIF(impressions, 0) AS follows_per_mille,
           (1000 * reach) // NULLIF(impressions, 0) AS reach_per_mille
    FROM posts
)
SELECT post_id, collected_at, post_type, impressions, likes_per_mille, shares_per_mille,
       follows_per_mille, reach_per_mille
FROM ratios
