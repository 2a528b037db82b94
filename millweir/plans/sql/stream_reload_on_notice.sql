-- uses: entries
SELECT n.upload_id AS notice_upload_id,
       n.notified_ts AS reload_ts,
       coalesce(
           lead(n.notified_ts) OVER (PARTITION BY n.hour_start ORDER BY n.notified_ts, n.upload_id),
           n.hour_start + INTERVAL 1 HOUR
       ) AS valid_to,
       v.upload_id AS loaded_upload_id,
       (SELECT count(*) FROM entries WHERE entries.upload_id = v.upload_id) AS entry_count
FROM (SELECT DISTINCT *, time_bucket(INTERVAL 1 HOUR, notified_ts) AS hour_start FROM lookup_uploads) AS n
LEFT JOIN versions AS v ON v.uploaded_ts <= n.notified_ts AND n.notified_ts < v.until_ts
