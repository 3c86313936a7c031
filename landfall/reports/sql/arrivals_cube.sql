SELECT coalesce(year, 'All') AS arrival_year, coalesce(season, 'All') AS season,
    coalesce(travel_mode, 'All') AS travel_mode, coalesce(visa, 'All') AS visa,
    count(*) AS visitors, avg(stay) AS average_stay
FROM (SELECT *, coalesce(arrival_year::VARCHAR, 'Unknown') AS year FROM arrivals)
GROUP BY CUBE (year, season, travel_mode, visa)
HAVING count(*) > 0
