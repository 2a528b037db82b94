SELECT *,
       row_number() OVER uploads AS version_no,
       lead(uploaded_ts) OVER uploads AS replaced_ts,
       coalesce(lead(uploaded_ts) OVER uploads, 'infinity') AS until_ts
FROM (SELECT DISTINCT upload_id, uploaded_ts FROM lookup_uploads WHERE object_name = 'users.ndjson')
WINDOW uploads AS (ORDER BY uploaded_ts, upload_id)
