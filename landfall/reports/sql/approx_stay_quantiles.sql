SELECT visa, immigrant_country, stays,
    sorted[(stays * 50 + 99) // 100] AS p50,
    sorted[(stays * 90 + 99) // 100] AS p90,
    sorted[(stays * 99 + 99) // 100] AS p99
FROM (
    SELECT visa, immigrant_country, count(*) AS stays, list(stay ORDER BY stay) AS sorted
    FROM arrivals
    WHERE stay >= 0
    GROUP BY ALL
)
