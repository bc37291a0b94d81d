SELECT * REPLACE (
    try_cast(round(spend_120_days / nullif(aov_120_days, 0)) AS INT) AS freq_120_days,
    try_cast(round(spend_150_days / nullif(aov_150_days, 0)) AS INT) AS freq_150_days,
    try_cast(round(spend_180_days / nullif(aov_180_days, 0)) AS INT) AS freq_180_days,
    try_cast(round(spend_365_days / nullif(aov_365_days, 0)) AS INT) AS freq_365_days
)
FROM ($latest_rows)
