SELECT *, DATE '2024-06-30' AS partition_date FROM ($customer_log)
