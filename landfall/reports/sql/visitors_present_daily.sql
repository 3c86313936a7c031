WITH visits AS (
    SELECT destination_state, arrival_date, departure_date, count(*) AS number
    FROM admissions
    WHERE arrival_date IS NOT NULL AND coalesce(stay, 0) >= 0
    GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT state_code,
        unnest((SELECT list(DISTINCT arrival_date) FROM fact WHERE arrival_date IS NOT NULL))
            AS calendar_date
    FROM state_codes
    WHERE state_code IS NOT NULL
)
SELECT state_code, calendar_date,
    coalesce(sum(number) FILTER (arrival_date = calendar_date), 0)::BIGINT AS arrivals,
    coalesce(sum(number) FILTER (departure_date = calendar_date), 0)::BIGINT AS departures,
    coalesce(sum(number) FILTER (departure_date IS DISTINCT FROM calendar_date), 0)::BIGINT
        AS present
FROM calendar
LEFT JOIN visits
    ON destination_state = state_code
    AND calendar_date BETWEEN arrival_date AND coalesce(departure_date, DATE '9999-12-31')
GROUP BY state_code, calendar_date
