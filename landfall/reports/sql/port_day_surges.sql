WITH days AS (
    SELECT arrival_port, arrival_date, count(*) AS visitors
    FROM fact
    WHERE arrival_port IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
),
looking_back AS (
    SELECT *, arrival_date - unnest([7, 14, 21, 28]) AS earlier_date
    FROM days
    WHERE arrival_date >= DATE '2016-01-29'
)
SELECT day.arrival_port, day.arrival_date, day.visitors,
    median(coalesce(earlier.visitors, 0))::DOUBLE AS usual
FROM looking_back AS day
LEFT JOIN days AS earlier
    ON earlier.arrival_port = day.arrival_port AND earlier.arrival_date = earlier_date
GROUP BY day.arrival_port, day.arrival_date, day.visitors
HAVING day.visitors >= 2 * usual + 3
