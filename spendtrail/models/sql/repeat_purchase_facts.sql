SELECT email, (-max(ahead) FILTER (ahead <= 0))::INT AS recency_days,
    count(*) FILTER (units > 0 AND ahead BETWEEN 1 AND 90) > 0 AS bought_again
FROM (SELECT *, day - DATE '2024-04-01' AS ahead FROM ($customer_sales))
GROUP BY email
HAVING min(ahead) <= 0
