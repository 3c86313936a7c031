SELECT city_code, city, count(*) AS visitors
FROM fact JOIN ports ON city_code = arrival_port
GROUP BY city_code, city
ORDER BY visitors DESC, city_code, city NULLS FIRST
LIMIT 10
