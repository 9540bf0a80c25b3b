WITH ratios AS (
    SELECT post_id, collected_at, post_type, account_id,
           impressions,
           (1000 * likes) // NULLIF(impressions, 0) AS likes_per_mille,
           (1000 * shares) // NULLIF(impressions, 0) AS shares_per_mille,
           (1000 * follows) // NULLIF(impressions, 0) AS follows_per_mille,
           (1000 * reach) // NULLIF(impressions, 0) AS reach_per_mille
    FROM posts
)
SELECT post_type, CAST(count(*) AS BIGINT) AS n_posts, avg(impressions) AS mean_impressions,
       var_samp(impressions) AS var_impressions,
       avg(likes_per_mille) AS mean_likes_per_mille, avg(shares_per_mille) AS mean_shares_per_mille,
       avg(follows_per_mille) AS mean_follows_per_mille, avg(reach_per_mille) AS mean_reach_per_mille
FROM ratios
GROUP BY post_type
