-- uses: objects, members
SELECT queue_messages.*, objects.payload IS NOT NULL AS is_object, user_id, event, first_name, last_name
FROM queue_messages
LEFT JOIN objects USING (payload)
LEFT JOIN (
    SELECT payload,
           max(value ->> '$') FILTER (name = 'user_id') AS user_id,
           max(value ->> '$') FILTER (name = 'event') AS event,
           max(value ->> '$') FILTER (name = 'first_name') AS first_name,
           max(value ->> '$') FILTER (name = 'last_name') AS last_name
    FROM members
    GROUP BY payload
) USING (payload)
