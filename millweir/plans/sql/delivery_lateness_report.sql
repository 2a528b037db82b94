WITH judged AS (
    SELECT allowed_s, message_id, time_bucket(INTERVAL 1 HOUR, publish_ts) AS hour_start,
           (epoch_us(arrival_ts) - epoch_us(publish_ts)) / 1e6 AS lag_s,
           coalesce(time_bucket(INTERVAL 20 SECONDS, publish_ts) + to_seconds(20 + allowed_s) <= seen, false) AS dropped
    FROM (
        SELECT *, max(publish_ts) OVER (ORDER BY arrival_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS seen
        FROM queue_deliveries
    ), (VALUES (0), (60), (600), (3600)) AS allowances(allowed_s)
)
SELECT allowed_s, hour_start, count(*) AS deliveries, count(*) FILTER (dropped) AS dropped,
       count(DISTINCT message_id) - count(DISTINCT message_id) FILTER (NOT dropped) AS lost_messages,
       max(lag_s) AS max_lag_s
FROM judged
GROUP BY ALL
