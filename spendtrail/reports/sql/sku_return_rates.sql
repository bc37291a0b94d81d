WITH sales AS (
    SELECT email, sku, day, greatest(units, 0) AS sold, greatest(-units, 0) AS returned
    FROM ($customer_sales)
    WHERE sku <> '' AND day IS NOT NULL
),
purchases AS (SELECT DISTINCT email, sku, day, day AS bought_on FROM sales WHERE sold > 0)
SELECT sku, sum(sold)::DOUBLE AS qty_sold, sum(returned)::DOUBLE AS qty_returned,
    qty_returned / nullif(qty_sold, 0) AS return_rate,
    sum(if(bought_on IS NULL, returned, 0))::DOUBLE AS qty_unmatched,
    sum(returned * (day - bought_on))::DOUBLE / nullif(sum(returned) FILTER (bought_on IS NOT NULL), 0)
        AS mean_days_to_return
FROM sales ASOF LEFT JOIN purchases USING (email, sku, day)
GROUP BY sku
