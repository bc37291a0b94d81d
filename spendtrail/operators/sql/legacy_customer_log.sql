SELECT * REPLACE (
    freq_60_days AS freq_120_days, freq_60_days AS freq_150_days,
    freq_60_days AS freq_180_days, freq_60_days AS freq_365_days
)
FROM ($customer_log)
ORDER BY email
