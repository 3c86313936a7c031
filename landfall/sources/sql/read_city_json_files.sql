SELECT file_name, port ->> 'city_code' AS city_code, port ->> 'city_name' AS city_name,
    port ->> 'state' AS state, malformed
FROM (
    SELECT file_name, NOT json_valid(line_text) AS malformed,
        unnest(json_extract(CASE WHEN malformed THEN '[{}]' ELSE line_text END, '$[*]')) AS port
    FROM delivered_lines
    WHERE feed = 'cities'
)
