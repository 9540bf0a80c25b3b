SELECT 'post_id' AS column_name, CAST(count(*) FILTER (WHERE post_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'description' AS column_name, CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'duration' AS column_name, CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'publish_time' AS column_name, CAST(count(*) FILTER (WHERE publish_time IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'permalink' AS column_name, CAST(count(*) FILTER (WHERE permalink IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'post_type' AS column_name, CAST(count(*) FILTER (WHERE post_type IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'data_comment' AS column_name, CAST(count(*) FILTER (WHERE data_comment IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'impressions' AS column_name, CAST(count(*) FILTER (WHERE impressions IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'reach' AS column_name, CAST(count(*) FILTER (WHERE reach IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'likes' AS column_name, CAST(count(*) FILTER (WHERE likes IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'shares' AS column_name, CAST(count(*) FILTER (WHERE shares IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'follows' AS column_name, CAST(count(*) FILTER (WHERE follows IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'comments' AS column_name, CAST(count(*) FILTER (WHERE comments IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'saves' AS column_name, CAST(count(*) FILTER (WHERE saves IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'plays' AS column_name, CAST(count(*) FILTER (WHERE plays IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
UNION ALL
SELECT 'collected_at' AS column_name, CAST(count(*) FILTER (WHERE collected_at IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM posts
