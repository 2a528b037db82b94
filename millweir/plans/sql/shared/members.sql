-- uses: objects
SELECT payload, member.key AS name, arg_max_null(member.value, member.id) AS value
FROM objects, json_each(payload) AS member
GROUP BY ALL
