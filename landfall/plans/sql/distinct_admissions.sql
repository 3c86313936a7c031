SELECT ['port_file', 'port', NULL, 'all'][grouping(arrival_port, file_month) + 1] AS grain,
    arrival_port, file_month, count(DISTINCT immigration_id) AS admissions
FROM fact
WHERE immigration_id IS NOT NULL AND arrival_port IS NOT NULL
GROUP BY ROLLUP (arrival_port, file_month)
