WITH distinct_rows AS (
    SELECT post_id, account_id, description, duration, publish_time, permalink, post_type, data_comment, date, impressions, reach, likes, shares, follows, comments, saves, plays, collected_at, count(*) AS copies FROM posts GROUP BY ALL
)
SELECT post_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(count(DISTINCT collected_at) AS BIGINT) AS n_snapshots,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM distinct_rows
GROUP BY post_id
HAVING sum(copies) >= 2
