SELECT email, first_order_date, latest_order_date, lifetime_spend, lifetime_order_cnt, lifetime_aov
FROM ($customer_log)
