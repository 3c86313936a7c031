WITH split AS (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || '=', '(''[^'']*'' *|[^=]*)=', 1),
            lambda field: nullif(regexp_replace(field, '^''(.*)'' *$', '\1'), '')
        ) AS fields
    FROM delivered_lines
    WHERE feed = 'states' AND line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT file_name, line_no, fields[1] AS state_code, fields[2] AS state_name,
    len(fields) <> 2 AS malformed
FROM split
