WITH series AS @spend_revenue_series
SELECT 0 AS lag, count(*) AS n_days, nullif(corr(ad_spend_eur, revenue_ht), 'NaN') AS pearson_r FROM series
UNION ALL
SELECT 1, count(*), nullif(corr(ad_spend_eur, revenue_lag_1), 'NaN') FROM series
