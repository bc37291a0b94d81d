SELECT * EXCLUDE (file_path, line_no)
FROM ($typed_rows)
WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_date, email ORDER BY file_path DESC, line_no DESC) = 1
