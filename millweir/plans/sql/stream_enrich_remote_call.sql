-- uses: deliveries, offline_answers
SELECT message_id, first_name, last_name, gender, probability
FROM deliveries JOIN offline_answers ON name = first_name
