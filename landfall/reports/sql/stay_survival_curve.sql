WITH stays AS (
    SELECT visa, coalesce(departure_date <= DATE '2017-12-31', false) AS ended,
        CASE WHEN ended THEN stay ELSE DATE '2017-12-31' - arrival_date END AS duration
    FROM admissions
    WHERE arrival_date <= DATE '2017-12-31' AND coalesce(stay, 0) >= 0
),
steps AS (
    SELECT visa, duration::INTEGER AS stay_days,
        (SELECT count(*) FROM stays AS other
         WHERE other.visa = stays.visa AND other.duration >= stays.duration) AS at_risk,
        count(*) AS departed
    FROM stays
    WHERE ended
    GROUP BY visa, duration
)
SELECT *,
    product(1 - departed / at_risk) OVER (PARTITION BY visa ORDER BY stay_days) AS still_present
FROM steps
