-- uses: entries
WITH marked AS (
    SELECT *,
           lag((version_no + 1, first_name, last_name)) OVER (PARTITION BY user_id ORDER BY version_no)
               IS DISTINCT FROM (version_no, first_name, last_name) AS starts_run
    FROM entries
)
SELECT user_id,
       arg_min(upload_id, version_no) AS from_upload_id,
       min(uploaded_ts) AS valid_from,
       arg_max_null(replaced_ts, version_no) AS valid_to,
       first_name, last_name,
       count(*)::INTEGER AS versions
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY user_id ORDER BY version_no) AS run FROM marked)
GROUP BY user_id, run, first_name, last_name
