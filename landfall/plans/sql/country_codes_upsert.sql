WITH stored AS (
    SELECT code, min(trim(country, ' ')) AS name FROM countries WHERE code IS NOT NULL GROUP BY code
),
revised AS (
    SELECT TRY_CAST(entry.code AS INTEGER) AS code, arg_max(trim(label, ' '), line_no) AS name
    FROM label_entries AS entry
    WHERE heading LIKE '/* I94CIT%' AND regexp_full_match(entry.code, ' *[+-]?[0-9]+ *')
        AND TRY_CAST(entry.code AS INTEGER) IS NOT NULL
    GROUP BY 1
)
SELECT coalesce(stored.code, revised.code) AS code, coalesce(revised.name, stored.name) AS country,
    stored.name AS previous_country,
    CASE WHEN stored.code IS NULL THEN 'inserted' WHEN revised.code IS NULL THEN 'retained'
         WHEN stored.name = revised.name THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored FULL JOIN revised ON stored.code = revised.code
