SELECT iata_code AS airline, airline_codes.airline AS airline_name, count(*) AS passengers
FROM fact JOIN airline_codes ON iata_code = fact.airline
GROUP BY ALL
