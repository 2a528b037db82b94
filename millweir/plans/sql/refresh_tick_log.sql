-- uses: entries
WITH ticks AS (
    SELECT unnest(generate_series(
        min(uploaded_ts), (SELECT max(publish_ts) + INTERVAL 1 MINUTE FROM queue_messages), INTERVAL 1 MINUTE
    )) AS tick_ts
    FROM versions
),
traffic AS (SELECT time_bucket(INTERVAL 1 MINUTE, publish_ts) AS minute_start, count(*) AS n FROM queue_messages GROUP BY 1)
SELECT tick_ts, v.upload_id,
       (SELECT count(*) FROM entries WHERE entries.upload_id = v.upload_id) AS entry_count,
       v.upload_id IS DISTINCT FROM lag(v.upload_id) OVER (ORDER BY tick_ts) AS changed,
       coalesce(traffic.n, 0) AS messages
FROM ticks
JOIN versions AS v ON v.uploaded_ts <= tick_ts AND tick_ts < v.until_ts
LEFT JOIN traffic ON minute_start = time_bucket(INTERVAL 1 MINUTE, tick_ts)
WHERE time_bucket(INTERVAL 1 MINUTE, tick_ts) <= (SELECT max(publish_ts) FROM queue_messages)
