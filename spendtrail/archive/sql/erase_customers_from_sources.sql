WITH text_lines AS (
    SELECT 'outlet' AS origin, * FROM outlet_exports UNION ALL SELECT 'archive', * FROM log_archive
),
data_lines AS (SELECT * FROM ($csv_lines) WHERE line_no > 1),
requests AS (SELECT request_id, nullif(lower(trim(email, ' ')), '') AS folded FROM erasure_requests),
named AS (
    SELECT origin, file_path, line_no, lower(trim(unnest(fields), ' ')) AS address FROM data_lines
    UNION
    SELECT origin, file_path, line_no, folded
    FROM data_lines, requests
    WHERE fields IS NULL AND contains(replace(lower(line_text), '"', ''), nullif(replace(folded, '"', ''), ''))
)
SELECT request_id,
    (SELECT count(*) FROM order_lines WHERE lower(trim(email, ' ')) = folded) AS shop_lines,
    (SELECT count(*) FROM line_edits WHERE lower(trim(email, ' ')) = folded) AS edits,
    (
        SELECT count(*) FROM email_changes WHERE folded IN (lower(trim(old_email, ' ')), lower(trim(new_email, ' ')))
    ) AS address_changes,
    (SELECT count(*) FROM named WHERE origin = 'outlet' AND address = folded) AS outlet_lines,
    (SELECT count(*) FROM named WHERE origin = 'archive' AND address = folded) AS archive_lines
FROM requests
