SELECT visa, avg(stay) AS average_stay
FROM arrivals
WHERE departure_date IS NOT NULL
GROUP BY visa
