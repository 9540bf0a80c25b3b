WITH split AS (
    SELECT *,
           CASE WHEN row_number() OVER (ORDER BY sample_id)
                     <= floor(count(*) OVER () * CAST(0.7 AS DOUBLE)) THEN 'train'
                ELSE 'valid' END AS split
    FROM cell_samples
)
SELECT sample_id, mean_radius, mean_texture, mean_perimeter, mean_area, mean_smoothness, mean_compactness, mean_concavity, mean_concave_points, mean_symmetry, mean_fractal_dimension, worst_radius, worst_area FROM split WHERE split = 'valid'
