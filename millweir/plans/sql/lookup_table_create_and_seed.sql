-- uses: versions, parsed_lines
SELECT user_id, first_name, last_name
FROM parsed_lines JOIN versions USING (upload_id)
WHERE is_good AND replaced_ts IS NULL
