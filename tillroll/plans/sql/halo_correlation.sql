WITH pairs AS (
    SELECT r.date - s.date AS days_later, ad_spend_eur, revenue_ht
    FROM @daily_ad_spend s JOIN @daily_revenue r ON r.date BETWEEN s.date AND s.date + 2
)
SELECT lag, count(days_later) AS n_days, nullif(corr(ad_spend_eur, revenue_ht), 'NaN') AS pearson_r
FROM (VALUES (0), (1), (2)) lags (lag) LEFT JOIN pairs ON days_later = lag
GROUP BY lag
