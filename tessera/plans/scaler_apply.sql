WITH split AS (
    SELECT *,
           CASE WHEN row_number() OVER (ORDER BY sample_id)
                     <= floor(count(*) OVER () * CAST(0.7 AS DOUBLE)) THEN 'train'
                ELSE 'valid' END AS split
    FROM cell_samples
),
train AS (SELECT * FROM split WHERE split = 'train'),
stats AS (
    SELECT avg(mean_radius) FILTER (WHERE mean_radius IS NOT NULL AND NOT isnan(mean_radius)) AS m_r,
           coalesce(nullif(stddev_pop(mean_radius) FILTER (WHERE mean_radius IS NOT NULL AND NOT isnan(mean_radius)), 0), 1.0) AS s_r,
           avg(mean_texture) FILTER (WHERE mean_texture IS NOT NULL AND NOT isnan(mean_texture)) AS m_t,
           coalesce(nullif(stddev_pop(mean_texture) FILTER (WHERE mean_texture IS NOT NULL AND NOT isnan(mean_texture)), 0), 1.0) AS s_t
    FROM train
)
SELECT sample_id, split,
       CASE WHEN mean_radius IS NOT NULL AND NOT isnan(mean_radius) THEN (mean_radius - m_r) / s_r END AS mean_radius,
       CASE WHEN mean_texture IS NOT NULL AND NOT isnan(mean_texture) THEN (mean_texture - m_t) / s_t END AS mean_texture
FROM split CROSS JOIN stats
