SELECT file_month, cicid, arrival_date, stay AS stay_days, visa, travel_mode,
    (SELECT min(country) FROM countries WHERE code = immigrant_country) AS country_name,
    (SELECT min(city) FROM ports WHERE city_code = arrival_port) AS port_city,
    (SELECT min(state_name) FROM state_codes WHERE state_code = destination_state) AS state_name,
    (SELECT min(names.airline) FROM airline_codes AS names WHERE iata_code = arrivals.airline)
        AS airline_name,
    (SELECT min(airport_name) FROM airports WHERE iata_code = arrival_port) AS airport_name
FROM arrivals
