WITH RECURSIVE forwards AS ($email_forwards),
walks (email, reached) AS (
    SELECT DISTINCT email, email FROM order_lines WHERE email <> ''
    UNION ALL
    SELECT email, new_email FROM walks JOIN forwards ON old_email = reached
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT old_email FROM forwards)),
run_sales AS (
    SELECT DATE '2024-07-01' AS run_date, reached AS email, order_id, day, revenue
    FROM ($typed_sales) JOIN ends USING (email)
)
SELECT * EXCLUDE (partition_date)
FROM ($log_of_run_sales)
JOIN (SELECT reached AS email, count(*) AS source_emails FROM ends GROUP BY reached) USING (email)
