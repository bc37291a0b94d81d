SELECT * EXCLUDE (file_path, line_no) FROM ($typed_rows)
