-- uses: accepted
SELECT DISTINCT * FROM accepted
