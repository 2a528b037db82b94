-- uses: deliveries, offline_answers
SELECT name AS first_name,
       CASE WHEN status = 200 THEN 'service' WHEN female <> male THEN 'counts' ELSE 'none' END AS origin,
       CASE WHEN origin <> 'counts' THEN s.gender WHEN female > male THEN 'female' ELSE 'male' END AS gender,
       if(origin = 'counts', greatest(female, male) / (female + male), s.probability) AS probability
FROM offline_answers AS s
LEFT JOIN (
    SELECT name, sum(if(gender = 'F', number, 0)) AS female, sum(if(gender = 'M', number, 0)) AS male
    FROM birth_names
    WHERE number > 0
    GROUP BY name
) USING (name)
WHERE name IN (SELECT first_name FROM deliveries)
