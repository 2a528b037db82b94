-- uses: accepted, entries
WITH ticks AS (
    SELECT unnest(generate_series(
        min(uploaded_ts), (SELECT max(publish_ts) + INTERVAL 1 MINUTE FROM queue_messages), INTERVAL 1 MINUTE
    )) AS tick_ts
    FROM versions
)
SELECT m.message_id, m.user_id, m.event,
       time_bucket(INTERVAL 20 SECONDS, m.publish_ts) AS window_start,
       t.tick_ts,
       v.upload_id,
       e.user_id IS NOT NULL AS matched,
       if(matched, e.first_name, 'unknown') AS first_name,
       if(matched, e.last_name, 'unknown') AS last_name
FROM accepted AS m
LEFT JOIN ticks AS t ON time_bucket(INTERVAL 1 MINUTE, t.tick_ts) = time_bucket(INTERVAL 1 MINUTE, m.publish_ts)
LEFT JOIN versions AS v ON v.uploaded_ts <= t.tick_ts AND t.tick_ts < v.until_ts
LEFT JOIN entries AS e ON e.upload_id = v.upload_id AND e.user_id = m.user_id
