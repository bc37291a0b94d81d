SELECT email, spend_60_days, freq_60_days, aov_60_days FROM ($customer_log) WHERE spend_60_days IS NOT NULL
