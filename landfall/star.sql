-- Definitions that the SQL statements of the queries share, over the raw tables (DuckDB).
WITH fact AS (
    SELECT
        file_month, cicid,
        admnum AS immigration_id,
        i94res AS immigrant_country,
        CASE WHEN trunc(arrdate) BETWEEN -715509 AND 2936549
             THEN DATE '1960-01-01' + trunc(arrdate)::INTEGER END AS arrival_date,
        CASE WHEN trunc(depdate) BETWEEN -715509 AND 2936549
             THEN DATE '1960-01-01' + trunc(depdate)::INTEGER END AS departure_date,
        i94port AS arrival_port,
        i94addr AS destination_state,
        i94mode AS arrival_mode,
        i94visa AS visa_type,
        visatype AS visa_classification,
        i94bir AS age,
        visapost AS visa_issued_at,
        gender,
        airline,
        fltno AS flightnum,
        i94mon AS arrival_month,
        TRY_CAST(trunc(i94yr) AS INTEGER) AS arrival_year
    FROM arrival_records
),
arrivals AS (
    SELECT *,
        (departure_date - arrival_date)::INTEGER AS stay,
        CASE visa_type WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student'
             ELSE 'Misc' END AS visa,
        CASE arrival_mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land'
             ELSE 'Not reported' END AS travel_mode,
        CASE WHEN arrival_month IN (3, 4, 5) THEN 'Spring'
             WHEN arrival_month IN (6, 7, 8) THEN 'Summer'
             WHEN arrival_month IN (9, 10, 11) THEN 'Fall'
             WHEN arrival_month IN (12, 1, 2) THEN 'Winter' ELSE '' END AS season
    FROM fact
),
admissions AS (
    SELECT * FROM arrivals
    WHERE immigration_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY immigration_id ORDER BY file_month DESC, cicid DESC) = 1
),
airports AS (
    SELECT iata_code, name AS airport_name, iso_country AS country,
        string_split(iso_region, '-')[2] AS state, municipality AS city, coordinates,
        type AS airport_type
    FROM airport_codes
    WHERE iso_country = 'US' AND iata_code IS NOT NULL
),
located_airports AS (
    SELECT DISTINCT iata_code, coordinates,
        TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE) AS lat,
        TRY_CAST(split_part(coordinates, ',', 2) AS DOUBLE) AS lon
    FROM airports
    WHERE regexp_full_match(coordinates, ' *[+-]?[0-9]+(\.[0-9]+)? *, *[+-]?[0-9]+(\.[0-9]+)? *')
        AND abs(lat) <= 90 AND abs(lon) <= 180
),
countries AS (
    SELECT CASE WHEN regexp_full_match(code, ' *[+-]?[0-9]+ *') THEN TRY_CAST(code AS INTEGER) END
        AS code, country
    FROM country_codes
),
states AS (
    SELECT state_code, state_name,
        CASE WHEN regexp_full_match(gdp, ' *[+-]?[0-9]+ *') THEN TRY_CAST(gdp AS INTEGER) END
            AS gdp,
        CASE WHEN regexp_full_match(gdp_per_capita, ' *[+-]?[0-9]+ *')
             THEN TRY_CAST(gdp_per_capita AS INTEGER) END AS gdp_per_capita,
        trim(string_split(region_name, '[')[1], ' ') AS region_name
    FROM state_codes JOIN state_gdp ON state_name = upper(trim(state, ' '))
),
ports AS (
    SELECT city_code, city_name AS city, state FROM city_codes WHERE state IS NOT NULL
),
readings AS (
    SELECT city, latitude, longitude,
        CASE WHEN regexp_full_match(dt, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND dt NOT LIKE '%0000-%'
             THEN month(TRY_CAST(trim(dt) AS DATE)) END AS month,
        CASE WHEN regexp_full_match(average_temperature, ' *[+-]?[0-9]+(\.[0-9]+)? *')
             THEN average_temperature END AS reading
    FROM city_temperatures
    WHERE country = 'United States'
),
seasonal AS (
    SELECT city, 'USA' AS country,
        round(avg(reading::FLOAT) FILTER (month IN (3, 4, 5)), 1) AS spring_temp,
        round(avg(reading::FLOAT) FILTER (month IN (6, 7, 8)), 1) AS summer_temp,
        round(avg(reading::FLOAT) FILTER (month IN (9, 10, 11)), 1) AS fall_temp,
        round(avg(reading::FLOAT) FILTER (month IN (12, 1, 2)), 1) AS winter_temp
    FROM readings
    GROUP BY city
),
populations AS (
    SELECT city, state_code AS state, sum(total) AS population, max(total) AS population_once,
        count(*) AS source_rows
    FROM (
        SELECT city, state_code,
            CASE WHEN regexp_full_match(total_population, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                 THEN total_population::DOUBLE END AS total
        FROM city_demographics
    )
    GROUP BY city, state_code
),
cities AS (
    SELECT ports.*, spring_temp, summer_temp, fall_temp, winter_temp, population
    FROM ports
    LEFT JOIN seasonal ON upper(seasonal.city) = upper(ports.city)
    LEFT JOIN populations
        ON upper(populations.city) = upper(ports.city)
            AND upper(populations.state) = upper(ports.state)
),
dimension_sizes(table_name, row_count) AS (
    SELECT 'airlines', count(*) FROM airline_codes
    UNION ALL SELECT 'country', count(*) FROM countries
    UNION ALL SELECT 'state', count(*) FROM states
    UNION ALL SELECT 'city', count(*) FROM cities
    UNION ALL SELECT 'airports', count(*) FROM airports
),
label_entries AS (
    SELECT line.line_no, heading.line_text AS heading,
        regexp_replace(trim(split_part(line.line_text, '=', 1), ' ;' || chr(9)),
                       '^''(.*)''$', '\1', 's') AS code,
        regexp_replace(trim(line.line_text[strpos(line.line_text, '=') + 1:], ' ;' || chr(9)),
                       '^''(.*)''$', '\1', 's') AS label
    FROM label_lines AS line
    ASOF JOIN (SELECT * FROM label_lines WHERE line_text LIKE '/*%') AS heading
        ON line.line_no >= heading.line_no
    WHERE contains(line.line_text, '=') AND line.line_no <> heading.line_no
)
