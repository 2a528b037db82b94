-- uses: name_totals
SELECT * FROM name_totals
