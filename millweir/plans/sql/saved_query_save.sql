-- uses: listed
SELECT query_id,
       (versions + 1)::INTEGER AS version,
       display_name,
       array_to_string(list_transform(pieces, lambda piece: if(piece = 'raw.user_log', 'raw.user_activity', piece)), '')
           AS sql_text,
       'migration@tools.example' AS author,
       'rename table' AS commit_message
FROM (SELECT *, regexp_extract_all(sql_text, '[A-Za-z0-9_.]+|[^A-Za-z0-9_.]+') AS pieces FROM listed)
WHERE list_contains(pieces, 'raw.user_log')
