SELECT date, revenue_ht, ad_spend_eur, lead(revenue_ht, 1) OVER (ORDER BY date) AS revenue_lag_1,
       lead(revenue_ht, 2) OVER (ORDER BY date) AS revenue_lag_2
FROM @daily_revenue JOIN @daily_ad_spend USING (date)
QUALIFY revenue_lag_2 IS NOT NULL
