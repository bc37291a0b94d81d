-- The typed sales of known customers, with the customer's first day and each line's age.
SELECT *, min(day) OVER (PARTITION BY email) AS first_day, (day - first_day)::INT AS age
FROM ($typed_sales)
WHERE email <> ''
