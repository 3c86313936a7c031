SELECT state_code, state_name, gdp,
    (1 + (SELECT count(*) FROM states AS other
          WHERE other.gdp > states.gdp OR (other.gdp IS NOT NULL AND states.gdp IS NULL)))::INTEGER
        AS wealth_rank
FROM states
