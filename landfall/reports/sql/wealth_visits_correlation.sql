WITH visits AS (
    SELECT visitor_group, destination_state, count(*) AS visitors
    FROM (SELECT unnest(['All', visa]) AS visitor_group, destination_state FROM arrivals)
    GROUP BY ALL
),
points AS (SELECT * FROM visits JOIN states ON state_code = destination_state)
SELECT visitor_group, count(visitors) AS states,
    nullif(corr(visitors, gdp), 'NaN'::DOUBLE) AS gdp_correlation,
    nullif(corr(visitors, gdp_per_capita), 'NaN'::DOUBLE) AS per_capita_correlation
FROM (VALUES ('All'), ('Business'), ('Pleasure'), ('Student')) AS wanted(visitor_group)
LEFT JOIN points USING (visitor_group)
GROUP BY visitor_group
