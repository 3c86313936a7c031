WITH temperatures AS (
    SELECT city AS spelling, unnest(['Spring', 'Summer', 'Fall', 'Winter']) AS season,
        unnest([spring_temp, summer_temp, fall_temp, winter_temp]) AS temperature
    FROM seasonal
),
points AS (
    SELECT *,
        (SELECT count(*) FROM arrivals
         WHERE arrival_port = city_code AND arrivals.season = point.season) AS visitors
    FROM (
        SELECT DISTINCT city_code, spelling, season, temperature
        FROM ports JOIN temperatures ON upper(spelling) = upper(city)
        WHERE city_code IS NOT NULL AND temperature IS NOT NULL
    ) AS point
)
SELECT wanted.season, count(temperature) AS points,
    nullif(corr(temperature, visitors), 'NaN'::DOUBLE) AS correlation
FROM (VALUES ('Spring'), ('Summer'), ('Fall'), ('Winter'), ('All')) AS wanted(season)
LEFT JOIN points ON wanted.season IN (points.season, 'All')
GROUP BY wanted.season
