-- uses: deliveries, offline_answers, latest_replies
SELECT m.message_id,
       'entity_id: ' || m.first_name AS cache_key,
       r.cache_key IS NOT NULL AS prewarmed,
       CASE WHEN NOT prewarmed THEN s.gender WHEN r.status = 200 THEN r.answer ->> 'gender' ELSE 'unknown' END
           AS gender,
       CASE WHEN NOT prewarmed THEN s.probability WHEN r.status = 200 THEN (r.answer ->> 'probability')::DOUBLE END
           AS probability
FROM deliveries AS m
JOIN offline_answers AS s ON s.name = m.first_name
LEFT JOIN (
    SELECT *, try_cast(body AS JSON) AS answer FROM latest_replies WHERE fetched_ts > '2025-03-02 18:00:00+00'
) AS r ON r.cache_key = 'entity_id: ' || m.first_name
