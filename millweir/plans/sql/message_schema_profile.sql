-- uses: objects, members
WITH taken AS (SELECT DISTINCT message_id, publish_ts, payload FROM queue_messages JOIN objects USING (payload))
SELECT name AS member_name,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array'
           ELSE 'number'
       END AS json_type,
       count(*) AS messages,
       count(*) / (SELECT count(*) FROM taken) AS share,
       min(publish_ts) AS first_ts,
       max(publish_ts) AS last_ts
FROM taken JOIN members USING (payload)
GROUP BY 1, 2
