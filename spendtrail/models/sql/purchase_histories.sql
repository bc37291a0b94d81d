SELECT email, (count(*) - 1)::INT AS repeat_days, (max(day) - min(day))::INT AS last_age,
    (DATE '2024-07-01' - min(day))::INT AS tenure
FROM ($purchase_days)
GROUP BY email
