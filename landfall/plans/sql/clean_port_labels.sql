SELECT city_code, city_name,
    CASE WHEN region[3] IN ('(', '#', ' ') THEN region[:2] ELSE nullif(region, '') END AS state
FROM (
    SELECT trim(code, ' ') AS city_code, trim(split_part(label, ',', 1), ' ') AS city_name,
        trim(split_part(label, ',', 2), ' ') AS region
    FROM label_entries
    WHERE heading LIKE '/* I94PORT%'
)
WHERE NOT regexp_matches(replace(city_name, ' ', ''), '^(NOTREPORTED|NoPORTCode|UNAVAILABLE)')
