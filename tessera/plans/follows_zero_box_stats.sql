WITH long AS (
    SELECT 'follows_per_mille' AS metric, post_type,
           CASE WHEN impressions IS NULL OR impressions = 0 THEN NULL
                ELSE (1000 * coalesce(follows, 0)) // impressions END AS value
    FROM posts
),
sets AS (
    SELECT metric, true AS is_total, CAST(NULL AS VARCHAR) AS post_type, value FROM long
    UNION ALL
    SELECT metric, false AS is_total, post_type, value FROM long
),
tiled AS (
    SELECT metric, is_total, post_type, value AS value,
           ntile(4) OVER (PARTITION BY metric, is_total, post_type ORDER BY value NULLS FIRST) AS tile
    FROM sets
),
breaks AS (
    SELECT metric, is_total, post_type, count(*) AS n_rows,
           max(value) FILTER (WHERE tile = 1) AS q1,
           max(value) FILTER (WHERE tile = 2) AS median,
           max(value) FILTER (WHERE tile = 3) AS q3
    FROM tiled GROUP BY metric, is_total, post_type
),
stats AS (
    SELECT *, CAST(q1 AS DOUBLE) - 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS lower_fence,
           CAST(q3 AS DOUBLE) + 1.5 * (CAST(q3 AS DOUBLE) - CAST(q1 AS DOUBLE)) AS upper_fence
    FROM breaks
),
outliers AS (
    SELECT s.metric, s.is_total, s.post_type, count(x.value) FILTER (WHERE x.value < s.lower_fence OR x.value > s.upper_fence) AS n_outliers
    FROM stats s LEFT JOIN sets x ON s.metric IS NOT DISTINCT FROM x.metric AND s.is_total IS NOT DISTINCT FROM x.is_total AND s.post_type IS NOT DISTINCT FROM x.post_type
    GROUP BY s.metric, s.is_total, s.post_type
)
SELECT s.is_total, s.post_type, CAST(s.n_rows AS BIGINT) AS n_rows, CAST(q1 AS BIGINT) AS q1,
       CAST(median AS BIGINT) AS median, CAST(q3 AS BIGINT) AS q3, lower_fence, upper_fence,
       CAST(n_outliers AS BIGINT) AS n_outliers
FROM stats s JOIN outliers o
  ON s.metric = o.metric AND s.is_total = o.is_total AND s.post_type IS NOT DISTINCT FROM o.post_type
