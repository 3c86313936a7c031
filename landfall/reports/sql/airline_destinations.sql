SELECT airline,
    (SELECT min(names.airline) FROM airline_codes AS names WHERE iata_code = fact.airline)
        AS airline_name,
    destination_state,
    count(*) AS passengers,
    count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share
FROM fact
WHERE airline IS NOT NULL
GROUP BY airline, destination_state
