WITH days AS (
    SELECT arrival_port, arrival_date, count(*) AS on_day
    FROM fact
    WHERE arrival_port IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT days.*, sum(earlier.on_day)::BIGINT AS in_week
    FROM days JOIN days AS earlier
        ON earlier.arrival_port = days.arrival_port
        AND days.arrival_date - earlier.arrival_date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT arrival_port,
    sum(on_day)::BIGINT AS visitors,
    first(arrival_date ORDER BY on_day DESC, arrival_date) AS peak_day,
    max(on_day) AS peak_day_visitors,
    first(arrival_date ORDER BY in_week DESC, arrival_date) AS peak_week_end,
    max(in_week) AS peak_week_visitors
FROM weeks
GROUP BY arrival_port
