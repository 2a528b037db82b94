WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, question_id ORDER BY start_s DESC, call_id DESC) = 1 AS is_last
    FROM (SELECT DISTINCT * FROM model_calls)
)
SELECT model_name, final_status, attempts, count(*) AS tasks, sum(wasted_s) AS wasted_s
FROM (
    SELECT max(model_name) FILTER (is_last) AS model_name,
           max(status) FILTER (is_last) AS final_status,
           count(*)::INTEGER AS attempts,
           coalesce(sum(end_s - start_s) FILTER (NOT is_last), 0) AS wasted_s
    FROM tries
    GROUP BY run_id, question_id
)
GROUP BY ALL
