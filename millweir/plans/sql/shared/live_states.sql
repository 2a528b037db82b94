SELECT *, labels['single-file-asset-type'] AS asset_type, count(DISTINCT change_id) OVER same_query AS versions
FROM saved_query_log
WINDOW same_query AS (PARTITION BY query_id)
QUALIFY row_number() OVER (same_query ORDER BY change_id DESC) = 1
    AND NOT bool_or(change_type = 'delete') OVER same_query
