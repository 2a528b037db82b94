-- uses: accepted, entries
SELECT m.message_id, m.user_id, m.event, m.reload_ts, v.upload_id,
       e.user_id IS NOT NULL AS matched,
       if(matched, e.first_name, 'unknown') AS first_name,
       if(matched, e.last_name, 'unknown') AS last_name
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, publish_ts) AS reload_ts FROM accepted) AS m
LEFT JOIN versions AS v ON v.uploaded_ts <= m.reload_ts AND m.reload_ts < v.until_ts
LEFT JOIN entries AS e ON e.upload_id = v.upload_id AND e.user_id = m.user_id
