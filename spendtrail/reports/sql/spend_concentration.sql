WITH customers AS (SELECT sum(revenue) AS amount, count(*) OVER () AS n FROM ($customer_sales) GROUP BY email),
ranked AS (SELECT *, ((100 * row_number() OVER (ORDER BY amount DESC) + n - 1) // n)::INT AS top_percent FROM customers)
SELECT top_percent, count(*) AS customers, sum(amount)::DOUBLE AS spend,
    min(amount)::DOUBLE AS min_spend, max(amount)::DOUBLE AS max_spend,
    (sum(sum(amount)) OVER (ORDER BY top_percent))::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM ranked
GROUP BY top_percent
