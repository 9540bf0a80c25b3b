WITH split AS (
    SELECT *,
           CASE WHEN row_number() OVER (ORDER BY sample_id)
                     <= floor(count(*) OVER () * CAST(0.7 AS DOUBLE)) THEN 'train'
                ELSE 'valid' END AS split
    FROM cell_samples
),
train AS (SELECT * FROM split WHERE split = 'train')
SELECT 'mean_radius' AS column_name, CAST(count(*) FILTER (WHERE mean_radius IS NOT NULL AND NOT isnan(mean_radius)) AS BIGINT) AS n_values,
       avg(mean_radius) FILTER (WHERE mean_radius IS NOT NULL AND NOT isnan(mean_radius)) AS mean,
       CASE WHEN stddev_pop(mean_radius) FILTER (WHERE mean_radius IS NOT NULL AND NOT isnan(mean_radius)) = 0 THEN 1.0
            ELSE stddev_pop(mean_radius) FILTER (WHERE mean_radius IS NOT NULL AND NOT isnan(mean_radius)) END AS std
FROM train
UNION ALL
SELECT 'mean_texture' AS column_name, CAST(count(*) FILTER (WHERE mean_texture IS NOT NULL AND NOT isnan(mean_texture)) AS BIGINT) AS n_values,
       avg(mean_texture) FILTER (WHERE mean_texture IS NOT NULL AND NOT isnan(mean_texture)) AS mean,
       CASE WHEN stddev_pop(mean_texture) FILTER (WHERE mean_texture IS NOT NULL AND NOT isnan(mean_texture)) = 0 THEN 1.0
            ELSE stddev_pop(mean_texture) FILTER (WHERE mean_texture IS NOT NULL AND NOT isnan(mean_texture)) END AS std
FROM train
