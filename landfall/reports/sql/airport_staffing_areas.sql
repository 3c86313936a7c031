WITH RECURSIVE places AS (
    SELECT * FROM located_airports WHERE regexp_full_match(iata_code, '[A-Z0-9]{3}')
),
links AS (
    SELECT DISTINCT a.iata_code AS here, b.iata_code AS there
    FROM places AS a JOIN places AS b
        ON 2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) <= 50
),
reached(iata_code, member) AS (
    SELECT DISTINCT iata_code, iata_code FROM places
    UNION
    SELECT iata_code, there FROM reached JOIN links ON here = member
),
areas AS (
    SELECT iata_code, min(member) AS area_code, count(*) AS area_airports,
        (SELECT count(*) FROM fact WHERE arrival_port = iata_code) AS visitors
    FROM reached
    GROUP BY iata_code
)
SELECT *, (sum(visitors) OVER (PARTITION BY area_code))::BIGINT AS area_visitors FROM areas
