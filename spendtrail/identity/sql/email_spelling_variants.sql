SELECT lower(trim(email, ' ')) AS folded_email, count(DISTINCT email)::INT AS spellings,
    first(email ORDER BY spelling_rows DESC, email) AS main_spelling, min(day) AS first_order_date,
    sum(revenue)::DOUBLE AS lifetime_spend, count(DISTINCT order_id)::INT AS lifetime_order_cnt
FROM (SELECT *, count(*) OVER (PARTITION BY email) AS spelling_rows FROM ($typed_sales))
WHERE folded_email <> ''
GROUP BY folded_email
HAVING spellings > 1
