WITH stations AS (
    SELECT latitude, longitude, avg(reading::DOUBLE) AS mean_temperature,
        TRY_CAST(trim(latitude, ' NS') AS DOUBLE) * IF(latitude LIKE '%S%', -1, 1) AS north,
        TRY_CAST(trim(longitude, ' EW') AS DOUBLE) * IF(longitude LIKE '%W%', -1, 1) AS east
    FROM readings
    WHERE regexp_full_match(latitude, ' *[0-9]+(\.[0-9]+)?[NS] *')
        AND regexp_full_match(longitude, ' *[0-9]+(\.[0-9]+)?[EW] *')
    GROUP BY latitude, longitude
)
SELECT iata_code, coordinates, station.*
FROM located_airports, LATERAL (
    SELECT latitude AS station_latitude, longitude AS station_longitude,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(north - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(north)) * pow(sin(radians(east - lon) / 2), 2))))
            AS distance_km,
        mean_temperature
    FROM stations
    WHERE abs(north) <= 90 AND abs(east) <= 180
    ORDER BY round(distance_km, 9), latitude, longitude
    LIMIT 1
) AS station
