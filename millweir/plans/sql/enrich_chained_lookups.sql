-- uses: accepted_once, newest_accounts, offline_answers
SELECT m.event,
       coalesce(s.gender, 'unknown') AS gender,
       count(*) AS messages,
       count(DISTINCT m.user_id) AS users,
       avg(s.probability) AS mean_probability
FROM accepted_once AS m
LEFT JOIN newest_accounts AS a USING (user_id)
LEFT JOIN offline_answers AS s ON s.name = coalesce(m.first_name, a.first_name)
GROUP BY 1, 2
