WITH checked(dimension, code, known) AS (
    SELECT 'country', (immigrant_country + 0)::VARCHAR,
        immigrant_country IN (SELECT code FROM countries) FROM fact
    UNION ALL
    SELECT 'city', arrival_port, arrival_port IN (SELECT city_code FROM ports) FROM fact
    UNION ALL
    SELECT 'state', destination_state, destination_state IN (SELECT state_code FROM states)
        FROM fact
    UNION ALL
    SELECT 'airlines', airline, airline IN (SELECT iata_code FROM airline_codes) FROM fact
    UNION ALL
    SELECT 'airports', arrival_port, arrival_port IN (SELECT iata_code FROM airports) FROM fact
)
SELECT wanted.dimension,
    count(checked.dimension) FILTER (code IS NULL) AS null_records,
    count(code) FILTER (known) AS matched_records,
    count(code) FILTER (known IS NOT TRUE) AS orphan_records,
    count(DISTINCT code) FILTER (known IS NOT TRUE) AS orphan_values
FROM (VALUES ('country'), ('city'), ('state'), ('airlines'), ('airports')) AS wanted(dimension)
LEFT JOIN checked ON checked.dimension = wanted.dimension
GROUP BY wanted.dimension
