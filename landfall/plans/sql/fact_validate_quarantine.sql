SELECT file_month, cicid, immigration_id,
    concat_ws(',',
        CASE WHEN immigration_id IS NULL THEN 'no_id' END,
        CASE WHEN arrival_date IS NULL THEN 'no_arrival' END,
        CASE WHEN departure_date < arrival_date THEN 'departure_before_arrival' END,
        CASE WHEN arrival_date IS NOT NULL
             AND (i94yr IS DISTINCT FROM year(arrival_date)
                  OR arrival_month IS DISTINCT FROM month(arrival_date)) THEN 'wrong_period' END,
        CASE WHEN coalesce(arrival_mode, 0) NOT IN (1, 2, 3, 9) THEN 'bad_mode' END,
        CASE WHEN coalesce(visa_type, 0) NOT IN (1, 2, 3) THEN 'bad_visa' END,
        CASE WHEN age < 0 OR age > 120 THEN 'bad_age' END
    ) AS reasons
FROM fact
JOIN (SELECT DISTINCT file_month, cicid, i94yr FROM arrival_records) USING (file_month, cicid)
WHERE reasons <> ''
