WITH counted AS (
    SELECT state_name,
        (SELECT count(*) FROM fact WHERE visa_type = 3 AND destination_state = state_code)
            AS students
    FROM states
)
SELECT *, (rank() OVER (ORDER BY students DESC))::INTEGER AS visitor_rank
FROM counted
WHERE students > 0
