SELECT date, orders, revenue_ht, ad_spend_eur, revenue_ht / nullif(ad_spend_eur, 0) AS roas
FROM @daily_revenue
JOIN (SELECT order_date AS date, count(*) AS orders FROM @delivered_orders GROUP BY ALL) USING (date)
LEFT JOIN @daily_ad_spend USING (date)
