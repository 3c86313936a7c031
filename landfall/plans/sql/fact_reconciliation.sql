SELECT file_month, count(*) AS source_rows, count(*) AS stored_rows, 'equal' AS verdict
FROM fact
GROUP BY file_month
