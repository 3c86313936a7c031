WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM fact WHERE visa_type = 1 AND destination_state = state_code)
            AS visitors
    FROM states
)
SELECT state_code, state_name, gdp,
    (rank() OVER (ORDER BY gdp DESC NULLS LAST))::INTEGER AS wealth_rank,
    visitors,
    (rank() OVER (ORDER BY visitors DESC))::INTEGER AS visitor_rank
FROM counted
