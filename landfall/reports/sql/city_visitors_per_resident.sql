WITH places AS (
    SELECT city, state, count(DISTINCT city_code) AS ports, count(cicid) AS visitors
    FROM (
        SELECT DISTINCT upper(city) AS city, upper(state) AS state, city_code
        FROM ports WHERE city IS NOT NULL
    )
    LEFT JOIN fact ON arrival_port = city_code
    GROUP BY ALL
)
SELECT *, CASE WHEN population > 0 THEN 1000 * visitors / population END AS visitors_per_1000
FROM (
    SELECT *,
        (SELECT max(population_once) FROM populations AS listed
         WHERE upper(listed.city) = places.city
             AND upper(listed.state) = places.state) AS population
    FROM places
)
