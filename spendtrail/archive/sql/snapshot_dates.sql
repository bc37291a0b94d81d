SELECT partition_date, row_number() OVER in_order AS date_no,
    lag(partition_date) OVER in_order AS previous_date, lead(partition_date) OVER in_order AS next_date
FROM (SELECT DISTINCT partition_date FROM ($latest_rows))
WINDOW in_order AS (ORDER BY partition_date)
