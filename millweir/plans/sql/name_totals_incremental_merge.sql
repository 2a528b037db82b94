-- uses: name_totals
SELECT n.name, n.total_people, n.row_pos, o.old_total, o.old_row_pos
FROM name_totals AS n
LEFT JOIN (
    SELECT name,
           sum(number)::BIGINT AS old_total,
           row_number() OVER (ORDER BY sum(number) DESC NULLS LAST, name NULLS LAST) - 1 AS old_row_pos
    FROM birth_names
    WHERE birth_year < 2010
    GROUP BY name
) AS o ON o.name IS NOT DISTINCT FROM n.name
