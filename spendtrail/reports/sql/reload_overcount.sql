SELECT email, count(*) AS row_count, count(*) FILTER (extra) AS extra_rows, sum(revenue)::DOUBLE AS counted_spend,
    (sum(revenue) FILTER (extra))::DOUBLE AS extra_spend, (sum(revenue) FILTER (NOT extra))::DOUBLE AS clean_spend
FROM (
    SELECT *, row_number() OVER (PARTITION BY email, line_id ORDER BY loaded_at, revenue) > 1 AS extra
    FROM ($customer_sales)
)
GROUP BY email
HAVING bool_or(extra)
