SELECT DISTINCT message_id, publish_ts, ordering_key, payload FROM queue_messages
