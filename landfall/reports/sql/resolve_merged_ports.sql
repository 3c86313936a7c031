WITH RECURSIVE mergers AS (
    SELECT trim(string_split(line_text, '''')[2], ' ') AS code,
        arg_max(regexp_extract(line_text, 'Merged into \(([^)]*)\)', 1), line_no) AS successor
    FROM label_lines
    WHERE line_text LIKE '%Merged into (%)%' AND line_text LIKE '%''%''%'
    GROUP BY code
),
used AS (
    SELECT arrival_port, count(*) AS visitors FROM fact WHERE arrival_port IS NOT NULL GROUP BY ALL
),
walks(arrival_port, final_port, hops) AS (
    SELECT arrival_port, arrival_port, 0 FROM used
    UNION ALL
    SELECT arrival_port, successor, hops + 1
    FROM walks JOIN mergers ON code = final_port
    WHERE hops < (SELECT count(*) FROM mergers)
)
SELECT arrival_port, final_port, hops, visitors,
    CASE WHEN final_port IS NOT NULL THEN sum(visitors) OVER (PARTITION BY final_port) END::BIGINT
        AS final_visitors
FROM used
LEFT JOIN (SELECT * FROM walks WHERE final_port NOT IN (SELECT code FROM mergers))
    USING (arrival_port)
