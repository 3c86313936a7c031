SELECT admnum AS immigration_id, count(*) AS row_count,
    count(DISTINCT (file_month, cicid)) AS versions,
    min(file_month) AS first_file, max(file_month) AS last_file,
    count(DISTINCT [depdate]) > 1 AS departure_changed,
    count(DISTINCT [i94addr]) > 1 AS destination_changed
FROM arrival_records
WHERE admnum IS NOT NULL
GROUP BY admnum
HAVING count(*) > 1
