WITH per_request AS (
    SELECT request_id, min(sent_at) AS sent_at, min(received_at) AS first_received_at,
           count(*) AS deliveries
    FROM score_requests GROUP BY request_id
),
lags AS (
    SELECT *, CAST(sent_at AS DATE) AS sent_date,
           date_diff('microsecond', sent_at, first_received_at) / 1e6 AS lag
    FROM per_request
)
SELECT sent_date, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(sum(deliveries) AS BIGINT) AS n_deliveries,
       CAST(count(*) FILTER (WHERE deliveries > 1) AS BIGINT) AS n_redelivered,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE lag > 600) AS BIGINT) AS n_late
FROM lags
GROUP BY sent_date
