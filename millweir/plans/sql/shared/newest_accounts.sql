SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY account_id DESC) = 1
