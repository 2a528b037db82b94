-- uses: accepted
SELECT user_id, count(account_id) OVER (PARTITION BY user_id) AS matches, account_id, first_name, last_name, email,
       phone, member_no, card_token, birth_date, balance, address, remarks, erase_requested
FROM (SELECT DISTINCT user_id FROM accepted)
LEFT JOIN user_accounts USING (user_id)
