SELECT arrival_port, airport_name, season, count(*) AS visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_port, airport_name) AS share
FROM arrivals JOIN airports ON iata_code = arrival_port
GROUP BY arrival_port, airport_name, season
