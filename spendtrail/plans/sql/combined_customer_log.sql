WITH run_sales AS (
    SELECT email, 'shop:' || order_id AS order_id, day, revenue, DATE '2024-07-01' AS run_date FROM ($typed_sales)
    UNION ALL
    SELECT email, 'outlet:' || order_id, order_date, coalesce(quantity * price, 0), DATE '2024-07-01'
    FROM ($ingest_outlet_exports)
    WHERE status = 'ok'
)
SELECT * EXCLUDE (partition_date) FROM ($log_of_run_sales)
