WITH final AS (
    SELECT * FROM fact WHERE date_trunc('month', file_month) <> DATE '2016-07-01'
    UNION ALL
    SELECT DISTINCT * FROM fact WHERE date_trunc('month', file_month) = DATE '2016-07-01'
)
SELECT file_month, arrival_year, TRY_CAST(trunc(arrival_month) AS INTEGER) AS arrival_month,
    count(*) AS row_count
FROM final
GROUP BY 1, 2, 3
