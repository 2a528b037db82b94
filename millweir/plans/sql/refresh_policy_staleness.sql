-- uses: accepted_once, entries
WITH choices AS (
    SELECT *, 'load_once' AS policy, (SELECT min(version_no) FROM versions) AS used_no FROM accepted_once
    UNION ALL
    SELECT *, 'ttl',
           (SELECT max(version_no) FROM versions WHERE uploaded_ts <= time_bucket(INTERVAL 1 MINUTE, publish_ts))
    FROM accepted_once
    UNION ALL
    SELECT *, 'on_change',
           (SELECT max(v.version_no) FROM versions AS v JOIN lookup_uploads AS n ON v.uploaded_ts <= n.notified_ts
            WHERE n.notified_ts <= publish_ts)
    FROM accepted_once
)
SELECT policy,
       time_bucket(INTERVAL 1 HOUR, publish_ts) AS hour_start,
       count(*) AS messages,
       count(*) FILTER (used_no IS DISTINCT FROM true_no) AS stale,
       count(*) FILTER ((u.user_id, u.first_name, u.last_name) IS DISTINCT FROM (t.user_id, t.first_name, t.last_name))
           AS wrong
FROM (SELECT *, (SELECT max(version_no) FROM versions WHERE uploaded_ts <= publish_ts) AS true_no FROM choices) AS m
LEFT JOIN entries AS u ON u.version_no = used_no AND u.user_id = m.user_id
LEFT JOIN entries AS t ON t.version_no = true_no AND t.user_id = m.user_id
GROUP BY 1, 2
