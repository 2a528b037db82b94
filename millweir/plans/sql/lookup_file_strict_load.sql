-- uses: versions, parsed_lines
SELECT * EXCLUDE (version_no),
       last_value(if(status = 'loaded', upload_id, NULL) IGNORE NULLS) OVER (ORDER BY version_no) AS serving_upload_id
FROM (
    SELECT upload_id, version_no,
           count(line_no) AS line_count,
           count(*) FILTER (NOT is_object) AS malformed,
           count(*) FILTER (is_object AND NOT is_good) AS incomplete,
           min(line_no) FILTER (NOT is_good) AS first_bad_line,
           count(DISTINCT user_id) FILTER (is_good) AS key_count,
           if(first_bad_line IS NULL, 'loaded', 'failed') AS status
    FROM versions LEFT JOIN parsed_lines USING (upload_id)
    GROUP BY upload_id, version_no
)
