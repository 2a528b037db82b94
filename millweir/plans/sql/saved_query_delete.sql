-- uses: listed
SELECT query_id, project_name, region_name,
       if(count(*) OVER (PARTITION BY project_name, region_name) = 1, 'deleted', 'ambiguous') AS outcome,
       versions AS versions_before,
       if(outcome = 'deleted', 0, versions) AS versions_after
FROM listed
WHERE display_name = 'scratch'
