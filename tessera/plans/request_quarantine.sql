WITH ranked AS (
    SELECT request_id, payload, received_at,
           row_number() OVER (PARTITION BY request_id ORDER BY received_at, payload NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_deliveries,
           min(received_at) OVER (PARTITION BY request_id) AS first_received_at
    FROM score_requests
),
firsts AS (SELECT * FROM ranked WHERE rn = 1),
checked AS (
    SELECT request_id, payload, first_received_at, n_deliveries,
           CASE WHEN payload IS NULL THEN 'null_payload'
                WHEN NOT json_valid(payload) THEN 'not_json'
                WHEN json_type(payload) <> 'ARRAY' THEN 'not_array'
                WHEN coalesce(list_bool_or([NOT (
                       json_type(x) = 'OBJECT'
                   AND coalesce(json_type(x, '$.sample_id'), '') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract(x, '$.sample_id') AS BIGINT) IS NOT NULL
                   AND coalesce(json_type(x, '$.mean_radius'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_texture'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_perimeter'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_area'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_smoothness'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_compactness'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_concavity'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_concave_points'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_symmetry'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.mean_fractal_dimension'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.worst_radius'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                   AND coalesce(json_type(x, '$.worst_area'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')) FOR x IN json_extract(payload, '$[*]')]), false)
                THEN 'bad_record'
           END AS reason
    FROM firsts
)
SELECT request_id, reason, first_received_at, CAST(n_deliveries AS BIGINT) AS n_deliveries
FROM checked WHERE reason IS NOT NULL
