WITH split AS (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || ';', '("[^"]*" *|[^;]*);', 1),
            lambda field: nullif(regexp_replace(field, '^"(.*)" *$', '\1'), '')
        ) AS fields
    FROM delivered_lines
    WHERE feed = 'demographics' AND line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT file_name, line_no, fields[1] AS city, fields[8] AS state,
    CASE WHEN regexp_full_match(fields[6], ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN fields[6]::DOUBLE END AS total_population,
    len(fields) <> 10 AS malformed
FROM split
