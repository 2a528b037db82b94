SELECT question_id,
       body,
       'Summarize the follwoing question in two sentences: ' || body AS prompt,
       CASE WHEN body IS NULL THEN 'skipped' WHEN length(prompt) > 8000 THEN 'refused' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN coalesce(nullif(regexp_extract(prompt, '^[^.]*\.[^.]*\.'), ''), prompt) END
           AS response
FROM forum_questions
