WITH split AS (
    SELECT file_name, line_no,
        list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*" *|[^,]*),', 1),
            lambda field: nullif(regexp_replace(field, '^"(.*)" *$', '\1'), '')
        ) AS fields
    FROM delivered_lines
    WHERE feed = 'temperatures' AND line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(fields[1], ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
         AND fields[1] NOT LIKE '%0000-%' THEN TRY_CAST(trim(fields[1]) AS DATE) END AS dt,
    CASE WHEN regexp_full_match(fields[2], ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN fields[2]::FLOAT END AS temperature,
    CASE WHEN regexp_full_match(fields[3], ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN fields[3]::FLOAT END AS uncertainty,
    fields[4] AS city, fields[5] AS country, fields[6] AS latitude, fields[7] AS longitude,
    len(fields) <> 7 AS malformed
FROM split
