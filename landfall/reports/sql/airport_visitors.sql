SELECT arrival_port, airport_name, count(*) AS visitors
FROM fact JOIN airports ON iata_code = arrival_port
GROUP BY ALL
