-- uses: offline_responses
SELECT question_id,
       coalesce(calls, 0) AS earlier_calls,
       CASE WHEN earlier IS NOT NULL THEN 'reused' WHEN status = 'ok' THEN 'answered' ELSE status END AS outcome,
       coalesce(earlier, response) AS response
FROM offline_responses
LEFT JOIN (
    SELECT question_id,
           count(DISTINCT call_id) AS calls,
           arg_max(response, call_id) FILTER (status = 'ok' AND response IS NOT NULL) AS earlier
    FROM model_calls
    GROUP BY question_id
) USING (question_id)
