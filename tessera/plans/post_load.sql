WITH latest AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY collected_at DESC) = 1
)
SELECT post_id, account_id, description, duration, coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) AS publish_time, permalink, post_type, data_comment, date, impressions, reach, likes, shares, follows, comments, saves, plays, collected_at
FROM latest
WHERE description IS NOT NULL AND duration IS NOT NULL AND permalink IS NOT NULL AND post_type IS NOT NULL AND date IS NOT NULL AND impressions IS NOT NULL AND reach IS NOT NULL AND likes IS NOT NULL AND shares IS NOT NULL AND comments IS NOT NULL AND saves IS NOT NULL AND coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) IS NOT NULL AND length(permalink) <= 50 AND length(post_type) <= 30 AND (data_comment IS NULL OR length(data_comment) <= 100)
