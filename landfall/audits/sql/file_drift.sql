WITH shares AS (
    SELECT file_month, column_name, value,
        count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name) AS share
    FROM (
        SELECT file_month, i94res::VARCHAR AS i94res, i94port, i94addr, i94mode::VARCHAR AS i94mode,
            i94visa::VARCHAR AS i94visa, visatype, gender, airline
        FROM arrival_records
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE file_month)))
    GROUP BY file_month, column_name, value
),
files AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_file
    FROM (SELECT DISTINCT file_month FROM arrival_records)
    QUALIFY previous_file IS NOT NULL
),
changes AS (
    SELECT files.file_month, column_name, previous_file, value,
        sum(IF(shares.file_month = previous_file, -share, share)) AS gain,
        bool_and(shares.file_month <> previous_file) AS is_new
    FROM files JOIN shares ON shares.file_month IN (files.file_month, previous_file)
    GROUP BY ALL
)
SELECT file_month, column_name, previous_file, sum(abs(gain)) / 2 AS shift,
    count(*) FILTER (is_new) AS new_values,
    first(value ORDER BY gain DESC, value NULLS FIRST) AS rising_value, max(gain) AS its_gain
FROM changes
GROUP BY file_month, column_name, previous_file
