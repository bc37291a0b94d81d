SELECT DISTINCT email, day FROM ($customer_sales) WHERE day < DATE '2024-07-01' AND units > 0
