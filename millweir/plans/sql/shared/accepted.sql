-- uses: deliveries
SELECT * FROM deliveries WHERE user_id IS NOT NULL
