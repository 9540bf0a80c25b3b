WITH latest AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) = 1
)
SELECT post_id, account_id, description, duration, publish_time, permalink, post_type, data_comment, date, impressions, reach, likes, shares, follows, comments, saves, plays, collected_at FROM latest
