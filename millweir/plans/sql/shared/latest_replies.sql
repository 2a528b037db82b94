SELECT * FROM service_replies
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY fetched_ts DESC, reply_id DESC) = 1
