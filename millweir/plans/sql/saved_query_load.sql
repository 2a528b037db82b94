-- uses: listed
SELECT project_name, region_name, display_name,
       CASE count(listed.query_id) WHEN 0 THEN 'not found' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       count(listed.query_id) AS candidates,
       CASE WHEN candidates = 1 THEN max(listed.query_id) END AS query_id,
       CASE WHEN candidates = 1 THEN max(listed.sql_text) END AS sql_text
FROM (SELECT DISTINCT project_name, region_name, display_name FROM saved_query_log WHERE display_name IS NOT NULL)
LEFT JOIN listed USING (project_name, region_name, display_name)
GROUP BY project_name, region_name, display_name
