SELECT lookup_lines.*,
       parsed.line_text IS NOT NULL AS is_object,
       coalesce(user_id IS NOT NULL AND names_present = 2, false) AS is_good,
       user_id, first_name, last_name
FROM lookup_lines
LEFT JOIN (
    SELECT line_text,
           arg_max_null(member.value ->> '$', member.id) FILTER (member.key = 'user_id') AS user_id,
           arg_max_null(member.value ->> '$', member.id) FILTER (member.key = 'first_name') AS first_name,
           arg_max_null(member.value ->> '$', member.id) FILTER (member.key = 'last_name') AS last_name,
           count(DISTINCT member.key) FILTER (member.key IN ('first_name', 'last_name')) AS names_present
    FROM (
        SELECT DISTINCT line_text
        FROM lookup_lines
        WHERE json_valid(line_text)
          AND regexp_matches(line_text, '^\s*\{')
          AND NOT regexp_matches(regexp_replace(line_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
    )
    LEFT JOIN LATERAL json_each(line_text) AS member ON true
    GROUP BY line_text
) AS parsed USING (line_text)
