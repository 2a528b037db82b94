-- uses: versions, parsed_lines
SELECT versions.*, user_id, first_name, last_name
FROM parsed_lines JOIN versions USING (upload_id)
WHERE is_good
QUALIFY row_number() OVER (PARTITION BY upload_id, user_id ORDER BY line_no DESC) = 1
