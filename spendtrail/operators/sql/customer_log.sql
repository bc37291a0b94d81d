WITH run_sales AS (SELECT *, DATE '2024-07-01' AS run_date FROM ($typed_sales))
SELECT * EXCLUDE (partition_date) FROM ($log_of_run_sales)
