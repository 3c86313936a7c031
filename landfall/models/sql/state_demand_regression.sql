WITH points AS (
    SELECT visa, ln(visitors) AS y, ln(gdp) AS size, ln(gdp_per_capita) AS wealth
    FROM (SELECT visa, destination_state, count(*) AS visitors FROM arrivals GROUP BY ALL)
    JOIN states ON state_code = destination_state
    WHERE gdp > 0 AND gdp_per_capita > 0
),
-- A coefficient is the slope on the part of its predictor that the other does not explain.
parts AS (
    SELECT *,
        size - wealth * regr_slope(size, wealth) OVER (PARTITION BY visa) AS own_size,
        wealth - size * regr_slope(wealth, size) OVER (PARTITION BY visa) AS own_wealth
    FROM points
    QUALIFY abs(corr(size, wealth) OVER (PARTITION BY visa)) < 1 - 1e-12
),
fits AS (
    SELECT visa, regr_slope(y, own_size) AS gdp_elasticity,
        regr_slope(y, own_wealth) AS per_capita_elasticity,
        avg(y) - gdp_elasticity * avg(size) - per_capita_elasticity * avg(wealth) AS intercept
    FROM parts
    GROUP BY visa
)
SELECT visa, count(y) AS states, intercept, gdp_elasticity, per_capita_elasticity,
    CASE WHEN min(y) < max(y) THEN
        1 - avg(pow(y - intercept - gdp_elasticity * size - per_capita_elasticity * wealth, 2))
            / var_pop(y)
    END AS r_squared
FROM (VALUES ('Business'), ('Pleasure'), ('Student')) AS wanted(visa)
LEFT JOIN points USING (visa)
LEFT JOIN fits USING (visa)
GROUP BY visa, intercept, gdp_elasticity, per_capita_elasticity
