-- uses: entries
SELECT v.upload_id,
       coalesce(n.user_id, o.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.first_name AS old_first_name, o.last_name AS old_last_name,
       n.first_name AS new_first_name, n.last_name AS new_last_name
FROM entries AS o
FULL JOIN entries AS n ON n.version_no = o.version_no + 1 AND n.user_id = o.user_id
JOIN versions AS v ON v.version_no = coalesce(n.version_no, o.version_no + 1)
WHERE (o.user_id, o.first_name, o.last_name) IS DISTINCT FROM (n.user_id, n.first_name, n.last_name)
