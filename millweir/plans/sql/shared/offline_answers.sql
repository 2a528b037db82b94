-- uses: deliveries
-- The offline name service, which answers from the CRC-32 of a name; here it is computed bit by bit.
SELECT name,
       if(crc % 10 = 0, 429, 200) AS status,
       CASE WHEN crc % 10 = 0 THEN 'unknown' WHEN crc % 2 = 1 THEN 'female' ELSE 'male' END AS gender,
       CASE WHEN crc % 10 <> 0 THEN (50 + crc % 51) / 100 END AS probability
FROM (
    SELECT name,
           list_transform(
               range(8 * strlen(name)),
               lambda i: (('0x' || substr(hex(encode(name)), 2 * (i // 8) + 1, 2))::BIGINT >> (i % 8)) & 1
           ) AS bits,
           xor(4294967295, list_reduce(
               list_prepend(4294967295, bits), lambda state, b: xor(state >> 1, (xor(state, b) & 1) * 3988292384)
           )) AS crc
    FROM (SELECT first_name AS name FROM deliveries UNION SELECT first_name FROM user_accounts)
    WHERE name IS NOT NULL
)
