WITH gdp_names AS (
    SELECT DISTINCT upper(trim(state, ' ')) AS gdp_name FROM state_gdp WHERE state IS NOT NULL
),
unused AS (SELECT * FROM gdp_names ANTI JOIN state_codes ON state_name = gdp_name),
lost AS (
    SELECT DISTINCT state_code, state_name, upper(trim(state_name, ' ')) AS plain_name
    FROM state_codes ANTI JOIN gdp_names ON state_name = gdp_name
    WHERE state_name IS NOT NULL
),
-- DuckDB measures edit distance in bytes, so each character is first mapped to a single byte.
alphabet AS (
    SELECT string_agg(letter, '') AS letters,
        (SELECT string_agg(chr(range::INTEGER), '') FROM range(1, 128)) AS bytes
    FROM (
        SELECT DISTINCT unnest(string_split(name, '')) AS letter
        FROM (SELECT gdp_name FROM unused UNION SELECT plain_name FROM lost) AS names(name)
    )
)
SELECT state_code, state_name, suggested_name, distance,
    (SELECT count(*) FROM fact WHERE destination_state = state_code) AS visitors
FROM lost
LEFT JOIN LATERAL (
    SELECT gdp_name AS suggested_name,
        levenshtein(translate(gdp_name, letters, bytes),
            translate(plain_name, letters, bytes))::INTEGER
            AS distance
    FROM unused, alphabet
    ORDER BY distance, gdp_name
    LIMIT 1
) ON true
