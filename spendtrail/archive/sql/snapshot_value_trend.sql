SELECT partition_date, count(*) AS customers,
    count(*) - lag(count(*)) OVER (ORDER BY partition_date) AS customer_change,
    count(*) FILTER (partition_date - latest_order_date BETWEEN 0 AND 89) AS active_90,
    count(*) FILTER (lifetime_order_cnt >= 2) AS repeat_customers, coalesce(sum(lifetime_spend), 0) AS total_spend,
    avg(spend_90_days) AS avg_spend_90_days, avg(spend_365_days) AS avg_spend_365_days
FROM ($latest_rows)
GROUP BY partition_date
