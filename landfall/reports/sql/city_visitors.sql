SELECT city, state, count(*) AS visitors
FROM fact JOIN ports ON city_code = arrival_port
GROUP BY city, state
