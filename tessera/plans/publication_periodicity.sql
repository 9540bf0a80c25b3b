WITH parsed AS (
    SELECT CAST(coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS day,
           impressions, likes
    FROM posts
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM parsed
),
daily AS (
    SELECT day, coalesce(sum(impressions), 0) AS impressions, coalesce(sum(likes), 0) AS likes
    FROM days LEFT JOIN parsed USING (day) GROUP BY day
),
series AS (
    SELECT metric, day, x - avg(x) OVER (PARTITION BY metric) AS x
    FROM (SELECT 'impressions' AS metric, day, CAST(impressions AS DOUBLE) AS x FROM daily
          UNION ALL SELECT 'likes', day, CAST(likes AS DOUBLE) FROM daily)
),
whole AS (SELECT metric, sum(x * x) AS square FROM series GROUP BY metric),
lags AS (SELECT CAST(unnest(range(1, 61)) AS INTEGER) AS lag)
SELECT w.metric, lag,
       (SELECT sum(a.x * b.x) FROM series a JOIN series b
        ON a.metric = b.metric AND b.day = a.day + lag WHERE a.metric = w.metric) / nullif(square, 0) AS autocorrelation
FROM whole w, lags
