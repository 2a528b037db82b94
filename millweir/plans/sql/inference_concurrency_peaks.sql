WITH calls AS (SELECT DISTINCT * FROM model_calls WHERE end_s > start_s),
moments AS (
    SELECT run_id, moment, sum(sum(step)) OVER in_time AS in_flight, lead(moment) OVER in_time - moment AS lasts
    FROM (SELECT run_id, start_s AS moment, 1 AS step FROM calls UNION ALL SELECT run_id, end_s, -1 FROM calls)
    GROUP BY run_id, moment
    WINDOW in_time AS (PARTITION BY run_id ORDER BY moment)
)
SELECT run_id,
       max(in_flight)::INTEGER AS peak,
       first(moment ORDER BY in_flight DESC, moment) AS peak_start_s,
       sum(lasts) FILTER (in_flight > 0) AS busy_s,
       any_value(total_s) / busy_s AS mean_in_flight
FROM moments JOIN (SELECT run_id, sum(end_s - start_s) AS total_s FROM calls GROUP BY run_id) USING (run_id)
GROUP BY run_id
