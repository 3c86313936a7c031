SELECT arrival_year, country, state_name, count(*) AS visitors
FROM fact
JOIN countries ON code = immigrant_country
JOIN states ON state_code = destination_state
GROUP BY ALL
