-- uses: live_states
SELECT query_id,
       (row_number() OVER changes)::INTEGER AS version,
       change_id,
       changed_ts AS valid_from,
       lead(changed_ts) OVER changes AS valid_to,
       display_name, sql_text, author,
       row_number() OVER changes = 1 OR sql_text IS DISTINCT FROM lag(sql_text) OVER changes AS text_changed
FROM (SELECT DISTINCT * FROM saved_query_log WHERE query_id IN (SELECT query_id FROM live_states))
WINDOW changes AS (PARTITION BY query_id ORDER BY change_id)
