WITH chosen AS (
    SELECT *, (SELECT count(*) FROM fact WHERE destination_state = state_code) AS visitors
    FROM states
    WHERE state_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state_code ORDER BY gdp DESC NULLS LAST, region_name NULLS LAST) = 1
),
regions AS (
    SELECT region_name, count(*) AS states, sum(gdp)::BIGINT AS gdp,
        sum(visitors)::BIGINT AS visitors
    FROM chosen
    GROUP BY region_name
)
SELECT *, gdp / nullif(sum(gdp) OVER (), 0) AS gdp_share,
    visitors / nullif(sum(visitors) OVER (), 0) AS visitor_share
FROM regions
