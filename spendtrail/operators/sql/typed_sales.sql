-- Every row of order_lines with its day, numbers and revenue.
SELECT *, coalesce(units * unit_price, 0) AS revenue
FROM (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date NOT LIKE '0000%'
            THEN try_cast(left(order_date, 10) AS DATE) END AS day,
        CASE WHEN regexp_full_match(quantity, $number_pattern) THEN try_cast(quantity AS DECIMAL(12, 3)) END AS units,
        CASE WHEN regexp_full_match(price, $number_pattern) THEN try_cast(price AS DECIMAL(19, 4)) END AS unit_price
    FROM order_lines
)
