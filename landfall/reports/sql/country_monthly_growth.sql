WITH months AS (
    SELECT immigrant_country, date_trunc('month', arrival_date)::DATE AS month_start,
        count(*) AS visitors
    FROM fact
    WHERE immigrant_country IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT months.*, other.visitors AS earlier,
        datediff('month', other.month_start, months.month_start) AS back
    FROM months JOIN months AS other USING (immigrant_country)
)
SELECT immigrant_country, month_start, visitors,
    coalesce(max(earlier) FILTER (back = 1), 0) AS previous_month,
    coalesce(max(earlier) FILTER (back = 12), 0) AS year_before,
    visitors / nullif(previous_month, 0) - 1 AS month_growth,
    visitors / nullif(year_before, 0) - 1 AS year_growth,
    (sum(earlier) FILTER (back BETWEEN 0 AND month(month_start) - 1))::BIGINT AS year_to_date
FROM pairs
GROUP BY immigrant_country, month_start, visitors
