WITH delays AS (
    SELECT travel_mode,
        CASE WHEN regexp_full_match(dtadfile, '[0-9]{8} *')
             THEN try_strptime(trim(dtadfile), '%Y%m%d')::DATE - arrival_date END AS delay
    FROM arrivals
    JOIN (SELECT DISTINCT file_month, cicid, dtadfile FROM arrival_records)
        USING (file_month, cicid)
)
SELECT travel_mode, days_to_file, count(*) AS records,
    sum(count(*)) OVER (PARTITION BY travel_mode ORDER BY days_to_file)
        / sum(count(*)) OVER (PARTITION BY travel_mode) AS share_filed
FROM (SELECT *, greatest(delay, 0)::INTEGER AS days_to_file FROM delays WHERE delay IS NOT NULL)
GROUP BY travel_mode, days_to_file
