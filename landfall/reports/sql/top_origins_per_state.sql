SELECT destination_state, visa, immigrant_country, count(*) AS visitors,
    (rank() OVER (PARTITION BY destination_state, visa ORDER BY count(*) DESC))::INTEGER
        AS origin_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY destination_state, visa) AS share
FROM arrivals
WHERE immigrant_country IS NOT NULL AND destination_state IN (SELECT state_code FROM state_codes)
GROUP BY destination_state, visa, immigrant_country
QUALIFY origin_rank <= 3
