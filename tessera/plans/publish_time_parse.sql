SELECT post_id, collected_at, publish_time,
       coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) AS publish_ts,
       CAST(coalesce(try_strptime(trim(publish_time), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(publish_time), '%m/%d/%Y %H:%M'), try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S')) AS DATE) AS publish_date
FROM posts
