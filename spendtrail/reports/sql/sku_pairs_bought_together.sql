WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS orders, count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, sku FROM ($typed_sales) WHERE order_id IS NOT NULL AND sku <> '' AND units > 0)
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) * a.baskets / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.orders, b.orders, a.baskets
HAVING count(*) >= 2
