WITH split AS (
    SELECT *,
           CASE WHEN row_number() OVER (ORDER BY sample_id)
                     <= floor(count(*) OVER () * CAST(0.7 AS DOUBLE)) THEN 'train'
                ELSE 'valid' END AS split
    FROM cell_samples
),
counts AS (SELECT split, target, count(*) AS n_rows FROM split GROUP BY split, target)
SELECT split, target, CAST(n_rows AS BIGINT) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY split) AS share
FROM counts
