WITH run_sales AS (SELECT *, DATE '2024-08-01' AS run_date FROM ($typed_sales)),
batches AS (
    SELECT email,
        CASE
            WHEN max(loaded_at) < TIMESTAMP '2024-05-01' THEN 1
            WHEN max(loaded_at) < TIMESTAMP '2024-06-01' THEN 2
            WHEN max(loaded_at) < TIMESTAMP '2024-07-01' THEN 3
            ELSE 4
        END AS last_batch
    FROM order_lines
    GROUP BY email
)
SELECT * EXCLUDE (partition_date) FROM ($log_of_run_sales) JOIN batches USING (email)
