WITH counted AS (
    SELECT state_name,
        (SELECT count(*) FROM fact WHERE visa_type = 1 AND destination_state = state_code)
            AS visitors
    FROM states
)
SELECT *, (rank() OVER (ORDER BY visitors DESC))::INTEGER AS visitor_rank
FROM counted
WHERE visitors > 0
