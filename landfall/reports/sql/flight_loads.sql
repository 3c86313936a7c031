WITH days AS (
    SELECT airline, coalesce(nullif(ltrim(upper(trim(flightnum, ' ')), '0'), ''), '0') AS flight,
        arrival_port, arrival_date, count(*) AS on_day
    FROM fact
    WHERE arrival_mode = 1 AND airline IS NOT NULL AND flightnum IS NOT NULL
        AND arrival_port IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
)
SELECT airline, flight, arrival_port, sum(on_day)::BIGINT AS passengers, count(*) AS flight_days,
    sum(on_day) / count(*) AS average_load, max(on_day) AS peak_load
FROM days
GROUP BY ALL
