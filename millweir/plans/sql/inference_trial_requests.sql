-- uses: offline_responses
SELECT question_id, prompt, 1200 AS max_output_tokens, 0::DOUBLE AS temperature, 0::DOUBLE AS top_p
FROM offline_responses
WHERE body IS NOT NULL
ORDER BY question_id
LIMIT 50
