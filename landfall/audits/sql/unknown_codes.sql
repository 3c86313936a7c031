WITH used(dimension, code) AS (
    SELECT 'country', regexp_replace(immigrant_country::VARCHAR, '\.0$', '') FROM fact
    UNION ALL SELECT 'city', arrival_port FROM fact
    UNION ALL SELECT 'state', destination_state FROM fact
    UNION ALL SELECT 'airlines', airline FROM fact
    UNION ALL SELECT 'airports', arrival_port FROM fact
),
listed(dimension, code) AS (
    SELECT 'country', code::VARCHAR FROM countries
    UNION SELECT 'city', city_code FROM ports
    UNION SELECT 'state', state_code FROM states
    UNION SELECT 'airlines', iata_code FROM airline_codes
    UNION SELECT 'airports', iata_code FROM airports
),
unlisted AS (
    SELECT dimension, code, count(*) AS fact_rows
    FROM used ANTI JOIN listed USING (dimension, code)
    WHERE code IS NOT NULL
    GROUP BY dimension, code
)
SELECT unlisted.*, min(listed.code) AS likely_code
FROM unlisted
LEFT JOIN listed ON listed.dimension = unlisted.dimension
    AND upper(trim(listed.code, ' ')) = upper(trim(unlisted.code, ' '))
GROUP BY ALL
