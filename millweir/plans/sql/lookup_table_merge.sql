-- uses: entries, newest_accounts
SELECT user_id,
       if(e.user_id IS NULL, a.first_name, e.first_name) AS first_name,
       if(e.user_id IS NULL, a.last_name, e.last_name) AS last_name,
       CASE
           WHEN a.user_id IS NULL THEN 'inserted'
           WHEN e.user_id IS NULL THEN 'kept'
           WHEN a.first_name IS DISTINCT FROM e.first_name OR a.last_name IS DISTINCT FROM e.last_name THEN 'updated'
           ELSE 'unchanged'
       END AS outcome
FROM newest_accounts AS a
FULL JOIN (SELECT * FROM entries WHERE replaced_ts IS NULL) AS e USING (user_id)
