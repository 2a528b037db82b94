-- uses: accepted_once
SELECT hour_start, first_notice_ts,
       count(*) FILTER (publish_ts >= first_notice_ts) AS immediate,
       count(*) FILTER (publish_ts < first_notice_ts) AS released,
       count(*) FILTER (first_notice_ts IS NULL) AS still_held,
       max(epoch_us(first_notice_ts) - epoch_us(publish_ts)) FILTER (publish_ts < first_notice_ts) / 1e6 AS max_wait_s
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, publish_ts) AS hour_start FROM accepted_once)
LEFT JOIN (
    SELECT time_bucket(INTERVAL 1 HOUR, notified_ts) AS hour_start, min(notified_ts) AS first_notice_ts
    FROM lookup_uploads
    GROUP BY 1
) USING (hour_start)
GROUP BY 1, 2
