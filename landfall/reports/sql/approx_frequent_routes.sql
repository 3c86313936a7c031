SELECT immigrant_country, arrival_port, destination_state, count(*) AS visitors
FROM fact
WHERE immigrant_country IS NOT NULL AND arrival_port IS NOT NULL AND destination_state IS NOT NULL
GROUP BY immigrant_country, arrival_port, destination_state
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
