SELECT line_no, 'country' AS list_name, code, label
FROM label_entries WHERE heading LIKE '/* I94CIT%'
UNION ALL
SELECT line_no, 'state', code, label
FROM label_entries WHERE heading LIKE '/* I94ADDR%'
