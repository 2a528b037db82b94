WITH pieces AS (
    SELECT archive_id, unnest(string_split(body, '🔒DLP🔒(')[2:]) AS piece FROM protected_notes
),
tokens AS (
    SELECT archive_id,
           try_cast(regexp_extract(piece, '^([0-9]+)\):', 1) AS INTEGER) AS size,
           left(regexp_replace(piece, '^[0-9]+\):', ''), size) AS payload
    FROM pieces
    WHERE size >= 40 AND size % 4 = 0 AND length(payload) = size AND regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}')
)
SELECT payload,
       count(*) AS occurrences,
       count(DISTINCT archive_id) AS notes,
       (length(rtrim(payload, '=')) * 3 // 4 - 28)::INTEGER AS value_bytes,
       count(*) / (SELECT count(*) FROM tokens) AS share
FROM tokens
GROUP BY payload
HAVING count(*) >= 2
