WITH split AS (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || '|', '(''[^'']*'' *|[^|]*)\|', 1),
            lambda field: nullif(regexp_replace(field, '^''(.*)'' *$', '\1'), '')
        ) AS fields
    FROM delivered_lines
    WHERE feed = 'countries' AND line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
         THEN TRY_CAST(fields[1] AS INTEGER) END AS code,
    fields[2] AS country, len(fields) <> 2 AS malformed
FROM split
