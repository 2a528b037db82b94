-- uses: deliveries
SELECT time_bucket(INTERVAL 20 SECONDS, publish_ts) AS window_start,
       count(*) FILTER (NOT is_object) AS malformed,
       count(*) FILTER (is_object AND user_id IS NULL) AS missing_key,
       count(user_id) FILTER (user_id IN (SELECT user_id FROM user_accounts)) AS matched,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_accounts)) AS unmatched
FROM deliveries
GROUP BY window_start
