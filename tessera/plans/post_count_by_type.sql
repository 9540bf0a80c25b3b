WITH counts AS (SELECT post_type, count(*) AS n_posts FROM posts GROUP BY post_type)
SELECT CAST(row_number() OVER (ORDER BY n_posts, post_type NULLS FIRST) AS INTEGER) AS position,
       post_type, CAST(n_posts AS BIGINT) AS n_posts
FROM counts
