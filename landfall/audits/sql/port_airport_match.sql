WITH coded AS (SELECT * FROM airports WHERE trim(iata_code, ' ') <> ''),
candidates AS (
    SELECT arrival_port, count(*) AS visitors,
        (SELECT min(iata_code) FROM coded WHERE iata_code = arrival_port) AS by_code,
        (SELECT min(iata_code)
         FROM coded JOIN ports
             ON upper(trim(coded.city, ' ')) = upper(trim(ports.city, ' '))
             AND upper(trim(coded.state, ' ')) = upper(trim(ports.state, ' '))
         WHERE city_code = arrival_port) AS by_city
    FROM fact
    WHERE arrival_mode = 1 AND arrival_port IS NOT NULL
    GROUP BY arrival_port
)
SELECT arrival_port, coalesce(by_code, by_city) AS iata_code,
    CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_city IS NOT NULL THEN 'city' ELSE 'none' END
        AS matched_by,
    visitors
FROM candidates
