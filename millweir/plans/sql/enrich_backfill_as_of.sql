-- uses: accepted_once, entries
SELECT m.message_id, m.publish_ts, m.user_id, v.upload_id,
       e.user_id IS NOT NULL AS matched,
       if(matched, e.first_name, 'unknown') AS first_name,
       if(matched, e.last_name, 'unknown') AS last_name
FROM accepted_once AS m
LEFT JOIN versions AS v ON v.uploaded_ts <= m.publish_ts AND m.publish_ts < v.until_ts
LEFT JOIN entries AS e ON e.upload_id = v.upload_id AND e.user_id = m.user_id
