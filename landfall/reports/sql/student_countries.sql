SELECT immigrant_country,
    (SELECT min(country) FROM countries WHERE code = immigrant_country) AS country,
    count(*) AS students
FROM arrivals
WHERE visa = 'Student'
GROUP BY immigrant_country
