WITH snapshots AS (SELECT DISTINCT post_id, collected_at, impressions, likes FROM posts)
SELECT post_id, collected_at, CAST(row_number() OVER w AS INTEGER) AS snapshot_no,
       lead(collected_at) OVER w AS valid_to, impressions, likes,
       impressions - lag(impressions) OVER w AS gained_impressions, likes - lag(likes) OVER w AS gained_likes
FROM snapshots WINDOW w AS (PARTITION BY post_id ORDER BY collected_at)
