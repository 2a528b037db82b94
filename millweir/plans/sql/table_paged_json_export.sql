SELECT row_number() OVER (ORDER BY balance DESC NULLS LAST, account_id) - 1 AS row_pos,
       row_pos // 1000 AS page_no,
       account_id,
       printf(
           '{"user_id":%s,"last_name":%s,"birth_date":%s,"balance":%s,"address":%s}',
           to_json(user_id)::VARCHAR,
           coalesce(to_json(last_name)::VARCHAR, 'null'),
           coalesce(to_json(birth_date)::VARCHAR, 'null'),
           coalesce(balance::VARCHAR, 'null'),
           coalesce(to_json(address)::VARCHAR, 'null')
       ) AS row_json
FROM user_accounts
