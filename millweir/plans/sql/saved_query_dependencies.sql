-- uses: listed
WITH RECURSIVE scripts AS (
    SELECT query_id, project_name, region_name, regexp_extract_all(lower(sql_text), '[a-z0-9_.]+') AS words FROM listed
),
edges AS (
    SELECT DISTINCT reader.query_id AS source, writer.query_id AS target
    FROM (SELECT *, unnest(words) AS word, unnest(words[2:]) AS next_word FROM scripts) AS reader
    JOIN scripts AS writer USING (project_name, region_name)
    WHERE reader.word IN ('from', 'join')
      AND writer.words[:4] = ['create', 'or', 'replace', 'table']
      AND writer.words[5] = reader.next_word
),
reach(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT reach.source, edges.target, reach.hops + 1
    FROM reach
    JOIN edges ON edges.source = reach.target
    ANTI JOIN recurring.reach AS seen ON seen.source = reach.source AND seen.target = edges.target
)
SELECT reach.source AS query_id, reach.target AS upstream_query_id, reach.hops, back.source IS NOT NULL AS in_cycle
FROM reach
LEFT JOIN reach AS back ON back.source = reach.target AND back.target = reach.source
WHERE reach.source <> reach.target
