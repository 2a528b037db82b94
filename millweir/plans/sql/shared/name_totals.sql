SELECT row_number() OVER (ORDER BY sum(number) DESC NULLS LAST, name NULLS LAST) - 1 AS row_pos,
       name,
       sum(number)::BIGINT AS total_people
FROM birth_names
GROUP BY name
