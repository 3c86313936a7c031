WITH going AS (SELECT * FROM fact WHERE destination_state IS NOT NULL),
counts AS (
    SELECT immigrant_country, airline, arrival_port, visa_classification, destination_state,
        count(*) AS visitors
    FROM going
    GROUP BY destination_state, CUBE (immigrant_country, airline, arrival_port, visa_classification)
    HAVING grouping(immigrant_country, airline, arrival_port, visa_classification) < 15
        AND grouping(immigrant_country) = (immigrant_country IS NULL)::INTEGER
        AND grouping(airline) = (airline IS NULL)::INTEGER
        AND grouping(arrival_port) = (arrival_port IS NULL)::INTEGER
        AND grouping(visa_classification) = (visa_classification IS NULL)::INTEGER
),
shares AS (
    SELECT destination_state, count(*) / sum(count(*)) OVER () AS share
    FROM going
    GROUP BY destination_state
)
SELECT counts.*,
    visitors / sum(visitors) OVER (
        PARTITION BY immigrant_country, airline, arrival_port, visa_classification) AS confidence,
    confidence / share AS lift
FROM counts JOIN shares USING (destination_state)
QUALIFY visitors >= 5 AND visitors * 1000 >= (SELECT count(*) FROM going) AND confidence >= 0.5
