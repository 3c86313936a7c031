WITH as_text AS (
    SELECT file_month, i94port, i94addr, visatype, visapost, gender, airline, fltno,
        COLUMNS('admnum|i94res|arrdate|depdate|i94mode|i94visa|i94bir|i94mon|i94yr')::VARCHAR
    FROM arrival_records
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    (count(*) - count(value)) / count(*) AS null_share, count(DISTINCT value) AS distinct_values
FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
GROUP BY file_month, column_name
