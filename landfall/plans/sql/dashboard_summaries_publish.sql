WITH labelled(summary, label, stay) AS (
    SELECT 'ports', arrival_port, stay FROM arrivals
    UNION ALL SELECT 'airlines', airline, stay FROM arrivals
    UNION ALL SELECT 'visas', visa, stay FROM arrivals
    UNION ALL SELECT 'seasons', season, stay FROM arrivals
    UNION ALL SELECT 'business_states', destination_state, stay FROM arrivals WHERE visa_type = 1
    UNION ALL SELECT 'student_states', destination_state, stay FROM arrivals WHERE visa_type = 3
    UNION ALL SELECT 'student_genders', gender, stay FROM arrivals WHERE visa_type = 3
    UNION ALL
    SELECT 'student_countries', TRY_CAST(trunc(immigrant_country) AS BIGINT)::VARCHAR, stay
    FROM arrivals WHERE visa_type = 3
)
SELECT summary, label, count(*) AS visitors, avg(stay) AS average_stay
FROM labelled
GROUP BY summary, label
