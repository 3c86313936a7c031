WITH listed(dimension, code, fact_rows) AS (
    SELECT 'airlines', iata_code, (SELECT count(*) FROM fact WHERE fact.airline = iata_code)
    FROM airline_codes
    UNION ALL
    SELECT 'airports', iata_code, (SELECT count(*) FROM fact WHERE arrival_port = iata_code)
    FROM airports
    UNION ALL
    SELECT 'city', city_code, (SELECT count(*) FROM fact WHERE arrival_port = city_code)
    FROM ports
    UNION ALL
    SELECT 'state', state_code, (SELECT count(*) FROM fact WHERE destination_state = state_code)
    FROM state_codes
    UNION ALL
    SELECT 'country', code::VARCHAR, (SELECT count(*) FROM fact WHERE immigrant_country = code)
    FROM countries
)
SELECT dimension, code, count(*) AS entries, fact_rows, fact_rows * (count(*) - 1) AS surplus_rows
FROM listed
WHERE code IS NOT NULL
GROUP BY dimension, code, fact_rows
HAVING count(*) > 1
