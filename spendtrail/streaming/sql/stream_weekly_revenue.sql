SELECT strftime(day, '%Y-%W') AS week,
    count(*) FILTER (NOT late) AS on_time_lines, coalesce(sum(revenue) FILTER (NOT late), 0)::DOUBLE AS on_time_revenue,
    count(*) FILTER (late) AS late_lines, coalesce(sum(revenue) FILTER (late), 0)::DOUBLE AS late_revenue
FROM (SELECT *, loaded_at::DATE - day > 7 AS late FROM ($typed_sales) WHERE day IS NOT NULL)
GROUP BY week
