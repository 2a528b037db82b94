-- uses: accepted_once, entries
SELECT user_id, count(*) AS messages, min(publish_ts) AS first_ts, max(publish_ts) AS last_ts,
       CASE
           WHEN user_id IN (SELECT user_id FROM entries) THEN 'removed'
           WHEN lower(trim(user_id, ' ')) IN (SELECT lower(trim(user_id, ' ')) FROM entries WHERE replaced_ts IS NULL)
               THEN 'near match'
           ELSE 'never known'
       END AS cause
FROM accepted_once
WHERE user_id NOT IN (SELECT user_id FROM entries WHERE replaced_ts IS NULL)
GROUP BY user_id
