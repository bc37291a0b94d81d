WITH delays AS (
    SELECT greatest(loaded_at::DATE - day, 0)::INT AS delay_days, count(*) AS line_count, sum(revenue) AS amount
    FROM ($typed_sales)
    WHERE day IS NOT NULL
    GROUP BY delay_days
)
SELECT delay_days, line_count, amount::DOUBLE AS revenue,
    sum(line_count) OVER so_far / sum(line_count) OVER () AS known_line_share,
    (sum(amount) OVER so_far)::DOUBLE / nullif(sum(amount) OVER (), 0) AS known_revenue_share
FROM delays
WINDOW so_far AS (ORDER BY delay_days)
