-- uses: live_states
SELECT * FROM live_states WHERE asset_type = 'sql'
