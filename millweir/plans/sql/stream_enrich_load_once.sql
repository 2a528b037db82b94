-- uses: accepted, entries
SELECT m.message_id, m.user_id, m.event,
       e.user_id IS NOT NULL AS matched,
       if(matched, e.first_name, 'unknown') AS first_name,
       if(matched, e.last_name, 'unknown') AS last_name
FROM accepted AS m
LEFT JOIN entries AS e ON e.version_no = 1 AND e.user_id = m.user_id
