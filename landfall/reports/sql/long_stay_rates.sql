SELECT visa, immigrant_country, count(*) AS visits,
    count(*) FILTER (stay > 90 AND departure_date <= as_of) AS left_late,
    count(*) FILTER (departure_date IS NULL OR departure_date > as_of) AS still_open,
    (left_late + still_open) / visits AS long_stay_rate
FROM admissions, (SELECT last_day(max(file_month)) AS as_of FROM fact)
WHERE coalesce(stay, 0) >= 0 AND arrival_date < as_of - 90
GROUP BY visa, immigrant_country
