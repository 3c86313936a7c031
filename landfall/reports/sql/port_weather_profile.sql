WITH listed AS (
    SELECT city_code, count(*) AS listings FROM ports WHERE city_code IS NOT NULL GROUP BY city_code
),
warmth AS (
    SELECT city_code, unnest(['Spring', 'Summer', 'Fall', 'Winter']) AS season,
        unnest([max(spring_temp), max(summer_temp), max(fall_temp), max(winter_temp)]) AS temperature
    FROM cities
    GROUP BY city_code
),
points AS (
    SELECT city_code, temperature, count(arrival_port) AS visits
    FROM warmth LEFT JOIN arrivals ON arrival_port = city_code AND arrivals.season = warmth.season
    GROUP BY city_code, warmth.season, temperature
)
SELECT city_code, listings, sum(visits)::BIGINT AS visitors, count(temperature)::INTEGER AS seasons,
    CASE WHEN seasons >= 3 AND count(DISTINCT temperature) > 1
            AND count(DISTINCT visits) FILTER (temperature IS NOT NULL) > 1
         THEN round(corr(temperature, visits), 6) END AS correlation
FROM listed JOIN points USING (city_code)
GROUP BY city_code, listings
