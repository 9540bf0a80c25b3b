SELECT post_id, 'not_null' AS rule, 'description' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE description IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'duration' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE duration IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'publish_time' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'permalink' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE permalink IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'post_type' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE post_type IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'date' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE date IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'impressions' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE impressions IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'reach' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE reach IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'likes' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE likes IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'shares' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE shares IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'comments' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE comments IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'not_null' AS rule, 'saves' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM posts WHERE saves IS NULL GROUP BY post_id
UNION ALL
SELECT post_id, 'max_length', 'permalink', CAST(count(*) AS BIGINT) FROM posts WHERE length(permalink) > 50 GROUP BY post_id
UNION ALL
SELECT post_id, 'max_length', 'post_type', CAST(count(*) AS BIGINT) FROM posts WHERE length(post_type) > 30 GROUP BY post_id
UNION ALL
SELECT post_id, 'max_length', 'data_comment', CAST(count(*) AS BIGINT) FROM posts WHERE length(data_comment) > 100 GROUP BY post_id
UNION ALL
SELECT post_id, 'primary_key', 'post_id', CAST(count(*) AS BIGINT) FROM posts GROUP BY post_id HAVING count(*) > 1
UNION ALL
SELECT NULL, 'min_rows', NULL, CAST(count(*) AS BIGINT) FROM posts HAVING count(*) < 2
