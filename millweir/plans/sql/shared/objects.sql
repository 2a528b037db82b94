-- The distinct payloads that are one strict JSON object. DuckDB also accepts trailing commas, NaN and Infinity.
SELECT DISTINCT payload
FROM queue_messages
WHERE json_valid(payload)
  AND regexp_matches(payload, '^\s*\{')
  AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
