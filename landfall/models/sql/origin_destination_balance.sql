WITH RECURSIVE cells AS (
    SELECT immigrant_country AS country, destination_state AS state, count(*) AS observed
    FROM fact
    WHERE immigrant_country IS NOT NULL
        AND destination_state IN (SELECT state_code FROM state_codes)
    GROUP BY ALL
),
targets AS (
    SELECT *,
        (SELECT count(*) FROM fact WHERE immigrant_country = country) AS country_target,
        (SELECT count(*) FROM fact WHERE destination_state = state)
            * (SELECT count(*) FROM fact WHERE immigrant_country IN (SELECT country FROM cells))
            / (SELECT count(*) FROM fact WHERE destination_state IN (SELECT state FROM cells))
            AS state_target
    FROM cells
),
fitted AS (
    SELECT *, observed::DOUBLE AS estimated, 0 AS step FROM targets
    UNION ALL
    SELECT country, state, observed, country_target, state_target,
        CASE WHEN step % 2 = 0
             THEN estimated * state_target / sum(estimated) OVER (PARTITION BY state)
             ELSE estimated * country_target / sum(estimated) OVER (PARTITION BY country) END,
        step + 1
    FROM fitted
    WHERE step < 20
)
SELECT country AS immigrant_country, state AS destination_state, observed, estimated
FROM fitted
WHERE step = 20
