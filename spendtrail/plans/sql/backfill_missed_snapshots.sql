WITH missed AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS run_date
    EXCEPT
    SELECT started_at::DATE FROM job_runs WHERE outcome = 'succeeded'
),
run_sales AS (SELECT * FROM ($typed_sales) JOIN missed ON day < run_date)
$log_of_run_sales
