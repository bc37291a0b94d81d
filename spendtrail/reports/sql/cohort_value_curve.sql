WITH days AS (SELECT email, first_day, age, sum(revenue) AS spend FROM ($customer_sales) WHERE age <= 365 GROUP BY ALL)
SELECT strftime(first_day, '%Y-%m') AS cohort, age_days, count(*) FILTER (age = 0) AS mature_customers,
    sum(spend)::DOUBLE AS cumulative_spend, cumulative_spend / mature_customers AS spend_per_customer
FROM (SELECT *, unnest(generate_series(age, 365))::INT AS age_days FROM days)
WHERE first_day + age_days <= DATE '2024-07-01'
GROUP BY cohort, age_days
