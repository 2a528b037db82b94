-- uses: accepted, newest_accounts
SELECT m.message_id, m.user_id, m.event, a.account_id,
       coalesce(m.first_name, a.first_name) AS first_name,
       coalesce(m.last_name, a.last_name) AS last_name
FROM accepted AS m
LEFT JOIN newest_accounts AS a USING (user_id)
