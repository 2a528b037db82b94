-- uses: listed
SELECT project_name, region_name, display_name, list(query_id ORDER BY query_id) AS query_ids, count(*) AS query_count
FROM listed
GROUP BY ALL
