SELECT state AS source, destination_state AS target, count(*) AS weight
FROM fact JOIN (SELECT DISTINCT city_code, state FROM city_codes) ON city_code = arrival_port
WHERE state <> destination_state
    AND state IN (SELECT state_code FROM state_codes)
    AND destination_state IN (SELECT state_code FROM state_codes)
GROUP BY ALL
