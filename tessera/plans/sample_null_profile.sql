SELECT 'sample_id' AS column_name, CAST(count(*) FILTER (WHERE sample_id IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_radius' AS column_name, CAST(count(*) FILTER (WHERE mean_radius IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_radius)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_texture' AS column_name, CAST(count(*) FILTER (WHERE mean_texture IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_texture)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_perimeter' AS column_name, CAST(count(*) FILTER (WHERE mean_perimeter IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_perimeter)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_area' AS column_name, CAST(count(*) FILTER (WHERE mean_area IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_area)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_smoothness' AS column_name, CAST(count(*) FILTER (WHERE mean_smoothness IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_smoothness)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_compactness' AS column_name, CAST(count(*) FILTER (WHERE mean_compactness IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_compactness)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_concavity' AS column_name, CAST(count(*) FILTER (WHERE mean_concavity IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_concavity)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_concave_points' AS column_name, CAST(count(*) FILTER (WHERE mean_concave_points IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_concave_points)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_symmetry' AS column_name, CAST(count(*) FILTER (WHERE mean_symmetry IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_symmetry)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'mean_fractal_dimension' AS column_name, CAST(count(*) FILTER (WHERE mean_fractal_dimension IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_fractal_dimension)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'worst_radius' AS column_name, CAST(count(*) FILTER (WHERE worst_radius IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(worst_radius)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'worst_area' AS column_name, CAST(count(*) FILTER (WHERE worst_area IS NULL) AS BIGINT) AS n_null, CAST(count(*) FILTER (WHERE isnan(worst_area)) AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
UNION ALL
SELECT 'target' AS column_name, CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) AS BIGINT) AS n_rows FROM cell_samples
