SELECT sku, day AS order_day, sku_catalog.sku_name,
    coalesce(sum(units) FILTER (units > 0), 0)::DOUBLE AS qty_sold,
    coalesce(sum(-units) FILTER (units < 0), 0)::DOUBLE AS qty_returned, sum(revenue)::DOUBLE AS revenue
FROM ($typed_sales) LEFT JOIN sku_catalog USING (sku)
WHERE sku <> '' AND DATE '2024-07-01' - day BETWEEN 1 AND 120
GROUP BY ALL
