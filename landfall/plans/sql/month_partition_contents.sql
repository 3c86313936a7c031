SELECT arrival_year, TRY_CAST(trunc(arrival_month) AS INTEGER) AS arrival_month,
    count(*) AS row_count, count(DISTINCT immigration_id) AS admissions,
    min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM fact
GROUP BY 1, 2
