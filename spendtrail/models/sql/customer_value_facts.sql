SELECT email, (sum(revenue) FILTER (ahead <= 0))::DOUBLE AS past_spend,
    coalesce(sum(revenue) FILTER (ahead BETWEEN 1 AND 180), 0)::DOUBLE AS actual_spend
FROM (SELECT *, day - DATE '2023-12-31' AS ahead FROM ($customer_sales))
GROUP BY email
HAVING min(ahead) <= 0
