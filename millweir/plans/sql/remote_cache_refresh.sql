-- uses: deliveries, offline_answers, latest_replies
SELECT cache_key,
       CASE
           WHEN r.status = 200 AND r.fetched_ts > '2025-03-02 18:00:00+00' THEN 'kept'
           WHEN wanted.cache_key IS NULL THEN 'evicted'
           WHEN r.cache_key IS NULL THEN 'added'
           ELSE 'refetched'
       END AS outcome,
       if(outcome = 'kept', r.status, wanted.status) AS status,
       CASE WHEN outcome = 'kept' THEN r.fetched_ts WHEN outcome <> 'evicted' THEN '2025-03-03 18:00:00+00' END
           AS fetched_ts
FROM latest_replies AS r
FULL JOIN (
    SELECT 'entity_id: ' || name AS cache_key, status FROM offline_answers WHERE name IN (SELECT first_name FROM deliveries)
) AS wanted USING (cache_key)
