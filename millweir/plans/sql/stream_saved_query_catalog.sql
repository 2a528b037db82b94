-- uses: live_states
SELECT query_id, change_id, project_name, region_name, display_name, asset_type, sql_text FROM live_states
