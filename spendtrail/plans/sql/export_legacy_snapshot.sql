SELECT row_number() OVER (ORDER BY email) AS row_no, * FROM ($legacy_customer_log)
