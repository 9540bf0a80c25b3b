WITH latest AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) = 1
),
tags AS (
    SELECT DISTINCT post_id, account_id, impressions, likes, reach,
           unnest(regexp_extract_all(lower(description), '#([\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*)', 1)) AS hashtag
    FROM latest
)
SELECT hashtag, CAST(count(*) AS BIGINT) AS n_posts, CAST(count(DISTINCT account_id) AS BIGINT) AS n_accounts,
       avg(impressions) AS mean_impressions,
       avg(1000 * likes // nullif(impressions, 0)) AS mean_likes_per_mille,
       avg(1000 * reach // nullif(impressions, 0)) AS mean_reach_per_mille
FROM tags GROUP BY hashtag
