WITH latest AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) = 1
),
counts AS (
    UNPIVOT (SELECT post_id, comments, follows, impressions, likes, reach, saves, shares FROM latest
             WHERE comments IS NOT NULL AND follows IS NOT NULL AND impressions IS NOT NULL AND likes IS NOT NULL
               AND reach IS NOT NULL AND saves IS NOT NULL AND shares IS NOT NULL)
    ON comments, follows, impressions, likes, reach, saves, shares INTO NAME metric VALUE x
),
ranks AS (
    SELECT post_id, metric, rank() OVER (PARTITION BY metric ORDER BY x)
           + (count(*) OVER (PARTITION BY metric, x) - 1) / 2 AS r
    FROM counts
)
SELECT a.metric AS metric_a, b.metric AS metric_b, CAST(count(*) AS BIGINT) AS n_posts, corr(a.r, b.r) AS correlation
FROM ranks a JOIN ranks b ON a.post_id = b.post_id AND a.metric < b.metric
GROUP BY a.metric, b.metric
