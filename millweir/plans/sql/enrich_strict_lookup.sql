-- uses: accepted_once, entries
WITH judged AS (
    SELECT *, count(*) FILTER (is_miss) OVER (PARTITION BY ordering_key ORDER BY publish_ts, message_id) AS misses
    FROM (SELECT *, user_id NOT IN (SELECT user_id FROM entries WHERE replaced_ts IS NULL) AS is_miss FROM accepted_once)
)
SELECT ordering_key,
       count(*) FILTER (misses = 0) AS enriched,
       max(message_id) FILTER (is_miss AND misses = 1) AS failed_message_id,
       max(user_id) FILTER (is_miss AND misses = 1) AS failed_user_id,
       greatest(count(*) FILTER (misses > 0) - 1, 0) AS blocked
FROM judged
GROUP BY ordering_key
