SELECT arrival_date, arrival_port, count(*) AS visitors,
    count(*) FILTER (visa_type = 3) AS students,
    count(stay) AS departed, coalesce(sum(stay), 0)::BIGINT AS stay_days
FROM arrivals
GROUP BY arrival_date, arrival_port
