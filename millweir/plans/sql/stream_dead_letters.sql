-- uses: deliveries
SELECT message_id,
       publish_ts,
       if(is_object, 'missing key', 'malformed json') AS reason,
       payload,
       'error ''' || reason || ''' for ' || coalesce(payload, '') AS message
FROM deliveries
WHERE user_id IS NULL
