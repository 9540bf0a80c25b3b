WITH per_request AS (
    SELECT request_id, min(sent_at) AS sent_at, min(received_at) AS first_received_at
    FROM score_requests GROUP BY request_id
),
lags AS (
    SELECT CAST(sent_at AS DATE) AS sent_date,
           date_diff('microsecond', sent_at, first_received_at) / 1e6 AS lag_seconds
    FROM per_request
),
ranked AS (
    SELECT sent_date, lag_seconds,
           row_number() OVER (PARTITION BY sent_date ORDER BY lag_seconds) AS rn,
           count(*) OVER (PARTITION BY sent_date) AS n
    FROM lags
)
SELECT sent_date, CAST(max(n) AS BIGINT) AS n_requests,
       max(lag_seconds) FILTER (WHERE rn = (n * 50 + 99) // 100) AS median_lag_seconds,
       max(lag_seconds) FILTER (WHERE rn = (n * 95 + 99) // 100) AS p95_lag_seconds
FROM ranked
GROUP BY sent_date
