-- uses: name_totals
SELECT request_no, row_pos, name, total_people, stop < (SELECT count(*) FROM name_totals) AS has_next
FROM name_totals
JOIN (VALUES (1, 0, 10), (2, 10, 1010), (3, 1010, 1035), (4, 10, 20)) AS requests(request_no, start, stop)
  ON start <= row_pos AND row_pos < stop
