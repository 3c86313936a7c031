SELECT table_name, progress, built_in_attempt, row_count
FROM dimension_sizes
JOIN (
    VALUES ('airlines', 100, 1), ('country', 200, 1), ('state', 300, 1), ('city', 400, 2),
        ('airports', 500, 2)
) AS expected(table_name, progress, built_in_attempt) USING (table_name)
