-- uses: accepted, entries
WITH reloads AS (
    SELECT publish_ts, coalesce(max(notified_ts) FILTER (notified_ts <= publish_ts), min(notified_ts)) AS reload_ts
    FROM queue_messages
    JOIN lookup_uploads ON time_bucket(INTERVAL 1 HOUR, notified_ts) = time_bucket(INTERVAL 1 HOUR, publish_ts)
    GROUP BY publish_ts
)
SELECT m.message_id, m.user_id, m.event,
       r.reload_ts IS NULL AS held,
       r.reload_ts,
       v.upload_id,
       CASE WHEN NOT held THEN e.user_id IS NOT NULL END AS matched,
       CASE WHEN matched THEN e.first_name WHEN NOT matched THEN 'unknown' END AS first_name,
       CASE WHEN matched THEN e.last_name WHEN NOT matched THEN 'unknown' END AS last_name
FROM accepted AS m
LEFT JOIN reloads AS r USING (publish_ts)
LEFT JOIN versions AS v ON v.uploaded_ts <= r.reload_ts AND r.reload_ts < v.until_ts
LEFT JOIN entries AS e ON e.upload_id = v.upload_id AND e.user_id = m.user_id
