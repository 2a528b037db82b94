-- uses: accepted_once, entries
SELECT m.message_id, m.user_id,
       later.upload_id AS repaired_upload_id,
       if(later.upload_id IS NULL, 'unknown', later.first_name) AS first_name,
       if(later.upload_id IS NULL, 'unknown', later.last_name) AS last_name,
       (epoch_us(later.uploaded_ts) - epoch_us(m.publish_ts)) / 1e6 AS wait_s
FROM accepted_once AS m
ANTI JOIN entries AS e ON e.user_id = m.user_id AND e.uploaded_ts <= m.publish_ts AND m.publish_ts < e.until_ts
LEFT JOIN entries AS later ON later.user_id = m.user_id AND later.uploaded_ts > m.publish_ts
QUALIFY row_number() OVER (PARTITION BY m.message_id ORDER BY later.version_no) = 1
