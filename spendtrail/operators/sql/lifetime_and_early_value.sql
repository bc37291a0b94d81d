SELECT email, first_order_date, latest_order_date, lifetime_spend, lifetime_order_cnt, lifetime_aov,
    spend_60_days, freq_60_days, aov_60_days
FROM ($customer_log)
